-- The rows that the topic's consumers write to each sink.
WITH judged AS (${topic_verdicts})
SELECT 'raw_messages' AS sink, count(*) AS row_count FROM judged
UNION ALL SELECT 'typed_events', count(*) FROM judged WHERE reject_reason IS NULL
UNION ALL SELECT 'rejects', count(reject_reason) FROM judged
UNION ALL SELECT 'item_views', count(*) FROM judged
          WHERE reject_reason IS NULL AND event = 'view_item'
UNION ALL SELECT 'user_spend', count(*) FROM (${spend_log})
