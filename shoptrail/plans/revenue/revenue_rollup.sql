SELECT ['channel', 'day', NULL, 'currency'][grouping(event_date, affiliation) + 1] AS level,
       currency, event_date, affiliation, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       sum(value) AS revenue, coalesce(sum(tax) FILTER (isfinite(tax)), 0) AS tax,
       coalesce(sum(shipping) FILTER (isfinite(shipping)), 0) AS shipping
FROM (SELECT DISTINCT * FROM (${stored_purchases}))
GROUP BY currency, ROLLUP (event_date, affiliation)
