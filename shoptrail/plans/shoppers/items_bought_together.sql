WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets
    FROM (SELECT DISTINCT message_id, line.item_id FROM (${order_lines}) WHERE line.item_id NOT NULL)
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       together * (SELECT count(DISTINCT message_id) FROM lines) / (baskets_a * baskets_b) AS lift
FROM lines a JOIN lines b ON a.message_id = b.message_id AND a.item_id < b.item_id
GROUP BY item_a, item_b, baskets_a, baskets_b
HAVING together >= 2
