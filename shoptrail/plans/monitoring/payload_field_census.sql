-- This holds for payloads whose keys are plain words and are not repeated.
WITH objects AS (
    SELECT DISTINCT message_id, publish_time, data
    FROM topic_messages
    WHERE CASE WHEN ${is_strict_json} THEN json_type(data) = 'OBJECT' END
),
nodes AS (
    SELECT message_id, publish_time, regexp_replace(n.fullkey[3:], '\[\d+\]', '[]', 'g') AS path,
           CASE WHEN n.type = 'VARCHAR' THEN 'string'
                WHEN n.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(n.type) END AS json_type
    FROM objects, json_tree(data) n
    WHERE n.fullkey <> '$'
)
SELECT path, json_type, count(*) AS occurrences, count(DISTINCT message_id) AS messages,
       min(publish_time) AS first_seen, max(publish_time) AS last_seen,
       path IN (SELECT path FROM (${declared_paths})) AS declared
FROM nodes
GROUP BY path, json_type
