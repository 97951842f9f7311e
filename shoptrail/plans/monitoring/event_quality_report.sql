SELECT event_date, count(*) AS row_count, count(*) - count(DISTINCT message_id) AS copies,
       count(*) FILTER (event NOT IN ('view_item', 'add_to_cart', 'purchase')) AS other_events,
       count(*) FILTER (user_id = '') AS empty_user,
       count(*) FILTER (client_id IS NULL OR client_id = '') AS no_client,
       count(*) FILTER (event IN ('view_item', 'add_to_cart')
                        AND coalesce(len(ecommerce.items), 0) = 0) AS no_items,
       count(*) FILTER (event = 'purchase' AND NOT coalesce(
           isfinite(p.tax) AND isfinite(p.shipping) AND isfinite(p.value), false)) AS unscorable,
       count(*) FILTER (event = 'purchase' AND isfinite(p.value) AND p.value <= 0) AS not_positive
FROM (SELECT *, ecommerce.purchase AS p FROM (${stored_events}))
GROUP BY event_date
