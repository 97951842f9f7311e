-- Each user's cumulative spend at every tenth purchase of the topic.
SELECT user_id, count(*) OVER so_far AS purchase_count, sum(value) OVER so_far AS summed_value
FROM (${topic_purchases})
WINDOW so_far AS (PARTITION BY user_id ORDER BY message_id ROWS UNBOUNDED PRECEDING)
QUALIFY purchase_count % 10 = 0
