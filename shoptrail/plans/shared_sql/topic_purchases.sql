-- The topic's valid purchases that have a value, redeliveries included.
SELECT message_id, publish_time, event_datetime, user_id,
       ecommerce.purchase.tax, ecommerce.purchase.shipping, ecommerce.purchase.value
FROM (${topic_events})
WHERE event = 'purchase' AND ecommerce.purchase.value NOT NULL
