WITH carts AS (SELECT * FROM (${stored_events}) WHERE event = 'add_to_cart')
SELECT message_id, position::INT AS position, event_datetime, user_id, client_id,
       i.item_id, i.item_name, i.price, i.quantity, i.price * i.quantity AS line_value
FROM carts, unnest(ecommerce.items) WITH ORDINALITY AS lines(i, position)
UNION ALL BY NAME
SELECT message_id, 0 AS position, event_datetime, user_id, client_id
FROM carts
WHERE coalesce(len(ecommerce.items), 0) = 0
