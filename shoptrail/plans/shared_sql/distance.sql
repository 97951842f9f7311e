-- The squared distance between the purchase p and the centroid c.
(pow(p.tax - c.tax, 2) + pow(p.shipping - c.shipping, 2) + pow(p.value - c.value, 2))
