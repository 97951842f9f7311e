WITH messages AS (
    SELECT request_id,
           CASE WHEN ${is_strict_json} THEN
               CASE WHEN json_type(data) IN ('OBJECT', 'ARRAY')
                    THEN regexp_replace(data, '("(?:[^"\\]|\\.)*")|\s+', '\1', 'g') END END AS data
    FROM (SELECT request_id, body AS data FROM tag_posts)
)
SELECT request_id, data NOT NULL AS published, data,
       CASE WHEN json_type(data, '$.event') = 'VARCHAR' THEN data ->> '$.event' END AS event,
       CASE WHEN json_type(data, '$.user_id') = 'VARCHAR' THEN data ->> '$.user_id' END AS user_id,
       CASE WHEN json_type(data) = 'OBJECT'
            THEN len(list_distinct(json_keys(data)))::INT END AS key_count
FROM messages
