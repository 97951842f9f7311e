SELECT date_trunc('minute', event_datetime) AS minute_start, count(*) AS purchases,
       sum(value) AS revenue
FROM (SELECT DISTINCT * FROM (${topic_purchases}))
GROUP BY minute_start
