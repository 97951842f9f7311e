SELECT DISTINCT message_id, publish_time, data FROM topic_messages
