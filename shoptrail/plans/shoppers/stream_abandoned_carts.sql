WITH additions AS (
    SELECT message_id, i.item_id, user_id, event_datetime AS added_at,
           sum(i.quantity)::BIGINT AS quantity
    FROM (${stored_once}), unnest(ecommerce.items) AS lines(i)
    WHERE event = 'add_to_cart' AND event_datetime NOT NULL AND i.item_id NOT NULL
    GROUP BY ALL
)
SELECT a.*
FROM additions a ANTI JOIN (${order_lines}) o
    ON o.user_id = a.user_id AND o.line.item_id = a.item_id
    AND o.event_datetime BETWEEN a.added_at AND a.added_at + INTERVAL 60 MINUTES
