SELECT event_date, event, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       sum(copies - 1)::BIGINT AS removed, max(copies) AS most_copies
FROM (SELECT event_date, event, message_id, count(*) AS copies FROM (${stored_events}) GROUP BY ALL)
GROUP BY event_date, event
