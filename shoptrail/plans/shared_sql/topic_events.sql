-- The topic's valid events, redeliveries included.
SELECT * FROM (${topic_verdicts}) WHERE reject_reason IS NULL
