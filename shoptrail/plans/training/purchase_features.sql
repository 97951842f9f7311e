SELECT message_id, user_id, p.tax, p.shipping, p.value,
       coalesce(isfinite(p.tax) AND isfinite(p.shipping) AND isfinite(p.value), false) AS usable
FROM (SELECT *, ecommerce.purchase AS p FROM click_events)
WHERE event = 'purchase'
