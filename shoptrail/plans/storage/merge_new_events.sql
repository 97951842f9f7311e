WITH merged AS (
    SELECT event_date, event, user_id, ecommerce.purchase.value, false AS is_new
    FROM (${stored_events})
    UNION ALL
    SELECT DISTINCT ON (message_id)
           event_datetime::DATE, event, user_id, ecommerce.purchase.value, true
    FROM (${topic_events})
    WHERE message_id NOT IN (SELECT message_id FROM click_events)
)
SELECT event_date, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS inserted,
       count(*) AS rows_after, count(DISTINCT user_id) AS users,
       coalesce(sum(value) FILTER (event = 'purchase' AND isfinite(value)), 0) AS purchase_value
FROM merged
GROUP BY event_date
