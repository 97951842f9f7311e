WITH messages AS (SELECT DISTINCT ON (message_id) * FROM (${topic_events}))
SELECT message_id, 'items' AS origin, position::INT AS position, event, user_id,
       i.index AS item_index, i.item_id, i.item_name, i.item_brand, i.item_category, i.item_variant,
       i.item_list_id, NULL::VARCHAR AS item_coupon, i.price AS unit_price, i.quantity
FROM messages, unnest(ecommerce.items) WITH ORDINALITY AS lines(i, position)
UNION ALL
SELECT message_id, 'purchase', position::INT, event, user_id,
       NULL, i.item_id, i.item_name, i.item_brand, i.item_category, i.item_variant,
       NULL, i.item_coupon, i.item_price, i.quantity
FROM messages, unnest(ecommerce.purchase.items) WITH ORDINALITY AS lines(i, position)
