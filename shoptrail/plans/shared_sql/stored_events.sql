-- The stored events with their time on a UTC clock, and their day.
SELECT * REPLACE (make_timestamp(epoch_us(event_datetime)) AS event_datetime),
       make_timestamp(epoch_us(event_datetime))::DATE AS event_date
FROM click_events
