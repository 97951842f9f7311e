-- The stored events without their redelivered copies.
SELECT DISTINCT ON (message_id) * FROM (${stored_events})
