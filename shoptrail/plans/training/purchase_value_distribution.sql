SELECT floor(value / 100)::BIGINT AS bucket, count(*) AS purchases,
       min(value) AS min_value, max(value) AS max_value, purchases / sum(purchases) OVER () AS share,
       sum(purchases) OVER (ORDER BY bucket) / sum(purchases) OVER () AS cumulative_share
FROM (${stored_purchases})
GROUP BY bucket
