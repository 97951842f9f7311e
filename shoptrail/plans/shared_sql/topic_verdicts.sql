-- Every topic message with its typed event and reject reason.
WITH payloads AS (SELECT DISTINCT message_id AS id, data FROM topic_messages)
SELECT m.message_id, make_timestamp(epoch_us(m.publish_time)) AS publish_time, m.data,
       v.* EXCLUDE (id)
FROM topic_messages m JOIN (${verdicts}) v ON m.message_id = v.id
