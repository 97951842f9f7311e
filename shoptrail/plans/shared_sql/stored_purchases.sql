-- The stored purchases that have a finite value, redeliveries included.
SELECT message_id, user_id, event_datetime, event_date, p.tax, p.shipping, p.value,
       p.currency, p.affiliation, coalesce(isfinite(p.tax) AND isfinite(p.shipping), false) AS usable
FROM (SELECT *, ecommerce.purchase AS p FROM (${stored_events}))
WHERE event = 'purchase' AND isfinite(p.value)
