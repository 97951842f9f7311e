SELECT delivery_id, message_id, envelope, reject_reason
FROM (${push_verdicts})
WHERE reject_reason NOT NULL
