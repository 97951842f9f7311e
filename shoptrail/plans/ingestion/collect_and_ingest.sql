WITH topic_messages AS (
    SELECT *
    FROM (SELECT request_id AS message_id, received_at AS publish_time, body AS data FROM tag_posts)
    WHERE CASE WHEN ${is_strict_json} THEN json_type(data) IN ('OBJECT', 'ARRAY') END
),
sinks AS (
    SELECT * FROM (${sink_counts})
    UNION ALL SELECT 'topic', count(*) FROM topic_messages
    UNION ALL SELECT 'refused_posts', (SELECT count(*) FROM tag_posts) - count(*) FROM topic_messages
)
SELECT sink, row_count, row_count >= 1000 AS ready FROM sinks
