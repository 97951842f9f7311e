-- Every push delivery with its typed event and reject reason.
WITH deliveries AS (${decoded_envelopes}),
payloads AS (SELECT delivery_id AS id, payload AS data FROM deliveries)
SELECT d.delivery_id, d.message_id, d.received_at, d.envelope, v.* EXCLUDE (id, reject_reason),
       CASE WHEN d.status = 'ok' THEN v.reject_reason ELSE d.status END AS reject_reason
FROM deliveries d JOIN (${verdicts}) v ON d.delivery_id = v.id
