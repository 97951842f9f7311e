SELECT dayname(event_datetime) AS weekday, hour(event_datetime)::INT AS hour_of_day,
       count(*) AS events, count(*) FILTER (event = 'view_item') AS views,
       count(*) FILTER (event = 'add_to_cart') AS carts,
       count(*) FILTER (event = 'purchase') AS purchases, count(DISTINCT user_id) AS users,
       purchases / nullif(views, 0) AS purchases_per_view
FROM (${stored_once})
WHERE event_datetime NOT NULL
GROUP BY weekday, hour_of_day
