WITH predictions AS (
    SELECT c.deployed_at, p.anomaly, c.centroid_no = 1 AS predicted
    FROM labeled_purchases p, deployed_centroids c
    WHERE isfinite(p.tax) AND isfinite(p.shipping) AND isfinite(p.value)
    QUALIFY row_number() OVER (
        PARTITION BY message_id, deployed_at ORDER BY ${distance}, centroid_no) = 1
)
SELECT deployed_at,
       count(*) FILTER (predicted AND anomaly) AS true_pos,
       count(*) FILTER (predicted AND NOT anomaly) AS false_pos,
       count(*) FILTER (NOT predicted AND anomaly) AS false_neg,
       count(*) FILTER (NOT predicted AND NOT anomaly) AS true_neg,
       (true_pos + true_neg) / nullif(count(anomaly), 0) AS accuracy,
       true_pos / nullif(true_pos + false_pos, 0) AS anomaly_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS anomaly_recall
FROM (SELECT DISTINCT deployed_at FROM deployed_centroids) LEFT JOIN predictions USING (deployed_at)
GROUP BY deployed_at
