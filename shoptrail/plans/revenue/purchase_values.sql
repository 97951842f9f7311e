SELECT message_id, user_id, value FROM (${stored_purchases})
