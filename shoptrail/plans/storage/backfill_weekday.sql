SELECT message_id, event_datetime, event, user_id, dayname(event_datetime) AS weekday
FROM (${stored_events})
