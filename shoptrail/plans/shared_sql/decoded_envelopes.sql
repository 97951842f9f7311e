-- Every push delivery with its status and payload.
WITH carried AS (
    SELECT *,
           CASE WHEN ${is_strict_json} THEN
               CASE WHEN json_type(data, '$.message.data') = 'VARCHAR'
                    THEN data ->> '$.message.data' END END AS encoded
    FROM (SELECT *, envelope AS data FROM push_envelopes)
),
decoded AS (
    SELECT *,
           CASE WHEN length(encoded) % 4 = 0 AND regexp_full_match(encoded, '[A-Za-z0-9+/]*={0,2}')
                THEN try(decode(from_base64(encoded))) END AS text
    FROM carried
)
SELECT delivery_id, message_id, make_timestamp(epoch_us(received_at)) AS received_at, envelope,
       CASE WHEN encoded IS NULL THEN 'empty_envelope'
            WHEN text IS NULL THEN 'bad_encoding' ELSE 'ok' END AS status,
       regexp_replace(text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS payload
FROM decoded
