WITH scored AS (
    SELECT *, ${nearest_in_latest} = 1 AS anomaly
    FROM (SELECT DISTINCT * FROM (${topic_purchases})) p
    WHERE tax NOT NULL AND shipping NOT NULL
)
SELECT date_trunc('hour', event_datetime) AS hour_start, count(*) AS purchases,
       count(*) FILTER (anomaly) AS anomalies, anomalies / purchases AS anomaly_rate,
       coalesce(sum(value) FILTER (NOT anomaly), 0) AS normal_revenue,
       coalesce(sum(value) FILTER (anomaly), 0) AS anomaly_revenue
FROM scored
GROUP BY hour_start
