SELECT message_id, ${nearest_in_latest} = 1 AS anomaly, tax, shipping, value
FROM (${stored_purchases}) p
WHERE usable
