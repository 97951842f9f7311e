SELECT message_id, publish_time, data FROM topic_messages
