SELECT message_id, event_datetime, event, user_id, client_id, page, page_previous,
       coalesce(len(ecommerce.items), 0)::INT AS item_count,
       coalesce(len(p.items), 0)::INT AS bought_count,
       p.transaction_id, p.affiliation, p.currency, p.coupon, p.tax, p.shipping, p.value
FROM (SELECT *, ecommerce.purchase AS p FROM (${topic_events}))
