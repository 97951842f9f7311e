SELECT received_at::DATE AS received_date, coalesce(reject_reason, 'accepted') AS outcome,
       count(*) AS deliveries, count(DISTINCT message_id) AS messages,
       deliveries / sum(deliveries) OVER (PARTITION BY received_date) AS share
FROM (${push_verdicts})
GROUP BY received_date, outcome
