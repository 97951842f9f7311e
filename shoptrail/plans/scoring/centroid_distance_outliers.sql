WITH assigned AS (
    SELECT c.centroid_no, p.message_id, p.user_id, p.tax, p.shipping, p.value,
           sqrt(${distance}) AS distance
    FROM (SELECT DISTINCT * FROM (${stored_purchases})) p, deployed_centroids c
    WHERE usable AND c.deployed_at = (SELECT max(deployed_at) FROM deployed_centroids)
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY distance, centroid_no) = 1
)
SELECT centroid_no,
       row_number() OVER (PARTITION BY centroid_no ORDER BY distance DESC, message_id)::INT AS place,
       * EXCLUDE (centroid_no)
FROM assigned
QUALIFY place <= 100
