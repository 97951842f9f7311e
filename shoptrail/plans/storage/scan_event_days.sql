SELECT message_id, event_date, event_datetime, event, user_id, page,
       coalesce(len(ecommerce.items), 0)::INT AS item_count, ecommerce.purchase.value
FROM (${stored_events})
WHERE event_datetime >= TIMESTAMP '2024-02-28 12:00:00'
  AND event_datetime < TIMESTAMP '2024-03-06 06:00:00'
