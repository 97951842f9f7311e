WITH sales AS (
    SELECT line.item_category, line.item_id, coalesce(sum(line.quantity), 0)::BIGINT AS units,
           coalesce(sum(line.item_price * line.quantity) FILTER (isfinite(line.item_price)), 0)
               AS revenue,
           count(DISTINCT message_id) AS purchases
    FROM (${order_lines})
    WHERE line.item_id NOT NULL
    GROUP BY ALL
)
SELECT item_category,
       row_number() OVER (PARTITION BY item_category ORDER BY units DESC, item_id)::INT AS place,
       item_id, units, revenue, purchases
FROM sales
QUALIFY place <= 10
