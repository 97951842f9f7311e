WITH scored AS (
    SELECT user_id, value, CASE WHEN usable THEN ${nearest_in_latest} = 1 END AS anomaly
    FROM (SELECT DISTINCT * FROM (${stored_purchases})) p
)
SELECT user_id,
       count(*) FILTER (NOT anomaly) AS normal_purchases,
       coalesce(sum(value) FILTER (NOT anomaly), 0) AS normal_value,
       count(*) FILTER (anomaly) AS flagged_purchases,
       coalesce(sum(value) FILTER (anomaly), 0) AS flagged_value,
       count(*) FILTER (anomaly IS NULL) AS unscored_purchases,
       coalesce(sum(value) FILTER (anomaly IS NULL), 0) AS unscored_value
FROM scored
GROUP BY user_id
