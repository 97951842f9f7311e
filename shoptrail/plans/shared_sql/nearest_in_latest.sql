-- The number of the latest model's centroid that is nearest to the purchase p.
(SELECT c.centroid_no FROM deployed_centroids c
 WHERE c.deployed_at = (SELECT max(deployed_at) FROM deployed_centroids)
 ORDER BY ${distance}, c.centroid_no LIMIT 1)
