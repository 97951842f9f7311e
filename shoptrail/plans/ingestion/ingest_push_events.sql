SELECT delivery_id, message_id, event_datetime, event, user_id, client_id, page, page_previous,
       dayname(event_datetime) AS weekday, event_datetime::DATE AS event_date,
       coalesce(len(ecommerce.items), 0)::INT AS item_count,
       coalesce(len(ecommerce.purchase.items), 0)::INT AS bought_count,
       ecommerce.purchase.transaction_id, ecommerce.purchase.value
FROM (${push_verdicts})
WHERE reject_reason IS NULL
