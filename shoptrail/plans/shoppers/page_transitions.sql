SELECT regexp_extract(page_previous, '^[^?#]*') AS from_page,
       regexp_extract(page, '^[^?#]*') AS to_page,
       count(*) AS moves, count(DISTINCT user_id) AS users,
       moves / sum(moves) OVER (PARTITION BY from_page) AS share
FROM (${stored_once})
WHERE from_page <> '' AND to_page <> '' AND from_page <> to_page
GROUP BY from_page, to_page
