WITH counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, event_datetime) - to_minutes(back) AS window_start,
           ecommerce.items[1].item_id AS item_id, count(*) AS views
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM (${stored_once}))
    WHERE event = 'view_item' AND event_datetime NOT NULL AND item_id NOT NULL
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY views DESC, item_id)::INT AS place,
       item_id, views
FROM counts
QUALIFY place <= 5
