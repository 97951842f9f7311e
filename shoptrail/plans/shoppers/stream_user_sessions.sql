WITH marked AS (
    SELECT *, coalesce(event_datetime > lag(event_datetime) OVER (
               PARTITION BY user_id, client_id ORDER BY event_datetime, message_id
           ) + INTERVAL 30 MINUTES, true) AS opens
    FROM (${stored_once})
    WHERE event_datetime NOT NULL
),
numbered AS (
    SELECT *, ecommerce.purchase.value, sum(opens::INT) OVER (
               PARTITION BY user_id, client_id ORDER BY event_datetime, message_id) AS visit
    FROM marked
)
SELECT user_id, client_id, min(event_datetime) AS started_at, max(event_datetime) AS ended_at,
       count(*) AS events, count(*) FILTER (event = 'view_item') AS views,
       count(*) FILTER (event = 'add_to_cart') AS carts,
       count(*) FILTER (event = 'purchase') AS purchases,
       coalesce(sum(value) FILTER (event = 'purchase' AND isfinite(value)), 0) AS revenue
FROM numbered
GROUP BY user_id, client_id, visit
