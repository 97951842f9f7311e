WITH versioned AS (
    SELECT message_id, tax, shipping, value,
           (SELECT max(deployed_at) FROM deployed_centroids
            WHERE epoch_us(deployed_at) <= epoch_us(publish_time)) AS deployed_at
    FROM (${topic_purchases})
    WHERE tax NOT NULL AND shipping NOT NULL
),
assigned AS (
    SELECT *, (SELECT c.centroid_no FROM deployed_centroids c WHERE c.deployed_at = p.deployed_at
               ORDER BY ${distance}, c.centroid_no LIMIT 1) AS centroid_no
    FROM versioned p
)
SELECT *, centroid_no = 1 AS anomaly FROM assigned
