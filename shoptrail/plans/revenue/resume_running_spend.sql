WITH purchases AS (
    SELECT user_id, message_id, value, false AS streamed FROM (${stored_purchases})
    UNION ALL
    SELECT user_id, message_id, value, true FROM (${topic_purchases})
    WHERE message_id NOT IN (SELECT message_id FROM click_events)
)
SELECT user_id, count(*) OVER so_far AS purchase_count, message_id,
       sum(value) OVER so_far AS summed_value
FROM purchases
WINDOW so_far AS (PARTITION BY user_id ORDER BY streamed, message_id ROWS UNBOUNDED PRECEDING)
QUALIFY streamed AND purchase_count % 10 = 0
