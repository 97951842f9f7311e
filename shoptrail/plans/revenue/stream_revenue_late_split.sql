WITH purchases AS (
    SELECT DISTINCT message_id, value, date_trunc('hour', event_datetime) AS hour_start,
           publish_time > hour_start + INTERVAL 70 MINUTES AS late
    FROM (${topic_purchases})
)
SELECT hour_start,
       count(*) FILTER (NOT late) AS on_time_purchases,
       coalesce(sum(value) FILTER (NOT late), 0) AS on_time_revenue,
       count(*) FILTER (late) AS late_purchases,
       coalesce(sum(value) FILTER (late), 0) AS late_revenue
FROM purchases
GROUP BY hour_start
