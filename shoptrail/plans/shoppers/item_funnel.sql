WITH dated AS (SELECT * FROM (${stored_events}) WHERE event_datetime NOT NULL),
viewed AS (
    SELECT user_id, ecommerce.items[1].item_id AS item_id, min(event_datetime) AS since
    FROM dated
    WHERE event = 'view_item' AND item_id NOT NULL
    GROUP BY ALL
),
carted AS (
    SELECT v.user_id, v.item_id, min(a.event_datetime) AS since
    FROM viewed v
    JOIN (SELECT *, unnest(ecommerce.items) AS line FROM dated WHERE event = 'add_to_cart') a
        ON a.user_id = v.user_id AND a.line.item_id = v.item_id AND a.event_datetime >= v.since
    GROUP BY ALL
),
bought AS (
    SELECT c.*
    FROM carted c SEMI JOIN (${order_lines}) o
        ON o.user_id = c.user_id AND o.line.item_id = c.item_id AND o.event_datetime >= c.since
)
SELECT item_id, count(*) AS viewers, count(carted.since) AS carters, count(bought.since) AS buyers,
       buyers / viewers AS conversion
FROM viewed LEFT JOIN carted USING (user_id, item_id) LEFT JOIN bought USING (user_id, item_id)
GROUP BY item_id
