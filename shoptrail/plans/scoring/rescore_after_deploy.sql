WITH scored AS (
    SELECT message_id, value,
           (SELECT c.centroid_no = 1 FROM deployed_centroids c
            WHERE epoch_us(c.deployed_at) <= epoch_us(p.event_datetime)
            ORDER BY c.deployed_at DESC, ${distance}, c.centroid_no LIMIT 1) AS old_anomaly,
           ${nearest_in_latest} = 1 AS anomaly
    FROM (SELECT DISTINCT * FROM (${stored_purchases})) p
    WHERE usable
)
SELECT *, CASE WHEN old_anomaly IS NULL THEN 'inserted'
               WHEN old_anomaly <> anomaly THEN 'updated' ELSE 'unchanged' END AS outcome
FROM scored
