WITH attempts AS (
    SELECT message_id, received_at,
           (epoch_us(received_at)
            - lag(epoch_us(received_at)) OVER (PARTITION BY message_id ORDER BY received_at)
           ) // 1000 AS wait_ms
    FROM push_envelopes
)
SELECT message_id, count(*) AS deliveries, min(received_at) AS first_at, max(received_at) AS last_at,
       min(wait_ms) AS shortest_wait_ms, max(wait_ms) AS longest_wait_ms
FROM attempts
GROUP BY message_id
HAVING count(*) > 1
