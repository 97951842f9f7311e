WITH judged AS (
    SELECT message_id, publish_time,
           CASE WHEN message_id IN (SELECT message_id FROM click_events) THEN 'stored'
                WHEN reject_reason IS NULL THEN 'pending' ELSE 'refused' END AS state
    FROM (${topic_verdicts})
)
SELECT date_trunc('hour', publish_time) AS hour_start, count(*) AS deliveries,
       count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (state = 'stored') AS stored,
       count(DISTINCT message_id) FILTER (state = 'refused') AS refused,
       count(DISTINCT message_id) FILTER (state = 'pending') AS pending,
       min(publish_time) FILTER (state = 'pending') AS oldest_pending, pending = 0 AS caught_up
FROM judged
GROUP BY hour_start
