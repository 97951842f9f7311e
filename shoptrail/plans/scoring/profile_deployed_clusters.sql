WITH assigned AS (
    SELECT c.deployed_at, c.centroid_no, p.value, ${distance} AS squared_distance
    FROM (SELECT *, row_number() OVER () AS row_no FROM (${stored_purchases})) p, deployed_centroids c
    WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY row_no, deployed_at ORDER BY squared_distance, centroid_no) = 1
)
SELECT deployed_at, centroid_no, count(a.value) AS purchases, min(a.value) AS min_value,
       avg(a.value) AS mean_value, max(a.value) AS max_value,
       avg(squared_distance) AS mean_squared_distance
FROM deployed_centroids LEFT JOIN assigned a USING (deployed_at, centroid_no)
GROUP BY deployed_at, centroid_no
