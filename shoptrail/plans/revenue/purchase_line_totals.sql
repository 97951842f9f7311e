WITH orders AS (
    SELECT message_id, coalesce(len(p.items), 0)::INT AS line_count,
           [i.item_price * i.quantity FOR i IN p.items
            IF isfinite(i.item_price) AND i.quantity NOT NULL] AS amounts,
           CASE WHEN isfinite(p.value) THEN p.value END AS value
    FROM (SELECT *, ecommerce.purchase AS p FROM (${stored_once}))
    WHERE event = 'purchase'
)
SELECT message_id, line_count, coalesce(len(amounts), 0)::INT AS priced_lines,
       list_sum(amounts) AS line_total, value, value / nullif(line_total, 0) AS value_ratio
FROM orders
