SELECT date_trunc('minute', make_timestamp(epoch_us(publish_time))) AS minute_start,
       count(*) AS deliveries, coalesce(sum(strlen(data)), 0)::BIGINT AS payload_bytes,
       coalesce(max(strlen(data)), 0) AS largest_bytes, count(*) / 60 AS per_second
FROM topic_messages
GROUP BY minute_start
