SELECT user_id, count(*) AS purchase_count, sum(value) AS summed_value
FROM (${stored_purchases})
GROUP BY user_id
