WITH purchases AS (
    SELECT user_id, message_id, event_datetime, value, false AS streamed FROM (${stored_purchases})
    UNION
    SELECT user_id, message_id, event_datetime, value, true FROM (${topic_purchases})
    WHERE message_id NOT IN (SELECT message_id FROM click_events)
)
SELECT user_id, count(*) AS purchase_count, sum(value) AS summed_value,
       max(event_datetime) AS last_purchase_at,
       CASE WHEN bool_and(streamed) THEN 'inserted'
            WHEN bool_or(streamed) THEN 'updated' ELSE 'unchanged' END AS outcome
FROM purchases
GROUP BY user_id
