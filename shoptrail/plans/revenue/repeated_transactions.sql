WITH orders AS (
    SELECT p.transaction_id, message_id, user_id,
           CASE WHEN isfinite(p.value) THEN p.value END AS value,
           message_id = min(message_id) OVER (PARTITION BY p.transaction_id) AS is_first
    FROM (SELECT *, ecommerce.purchase AS p FROM (${stored_once}))
    WHERE event = 'purchase' AND p.transaction_id <> ''
)
SELECT transaction_id, count(*) AS messages, min(message_id) AS first_message_id,
       max(user_id) FILTER (is_first) AS user_id, max(value) FILTER (is_first) AS first_value,
       coalesce(sum(value) FILTER (NOT is_first), 0) AS repeated_value,
       count(DISTINCT value) > 1 AS values_differ
FROM orders
GROUP BY transaction_id
HAVING count(*) > 1
