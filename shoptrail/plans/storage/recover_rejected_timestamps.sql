WITH candidates AS (
    SELECT DISTINCT message_id, event, user_id,
           regexp_extract(try(data ->> 'event_datetime'),
                          '^(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.\d+)?(?:Z|([+-]\d\d:\d\d))?$',
                          ['day', 'clock', 'zone']) AS sent
    FROM (${topic_verdicts})
    WHERE reject_reason = 'bad_timestamp' AND sound_but_for_time
),
reread AS (
    SELECT *, make_timestamp(epoch_us(try_strptime(
               sent.day || ' ' || sent.clock || coalesce(nullif(sent.zone, ''), '+00:00'),
               '%Y-%m-%d %H:%M:%S%z'))) AS event_datetime
    FROM candidates
)
SELECT message_id, event, user_id, event_datetime NOT NULL AS recovered, event_datetime,
       dayname(event_datetime) AS weekday
FROM reread
