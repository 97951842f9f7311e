SELECT user_id, count(*) OVER so_far AS purchase_count, message_id,
       sum(value) OVER so_far AS summed_value
FROM (${stored_purchases})
WINDOW so_far AS (PARTITION BY user_id ORDER BY message_id ROWS UNBOUNDED PRECEDING)
QUALIFY purchase_count % 10 = 0
