-- The lines of the stored purchases, each message once.
SELECT message_id, user_id, event_datetime,
       generate_subscripts(ecommerce.purchase.items, 1)::INT AS position,
       unnest(ecommerce.purchase.items) AS line
FROM (${stored_once})
WHERE event = 'purchase'
