WITH RECURSIVE named AS (SELECT * FROM (${stored_once}) WHERE user_id <> ''),
devices AS (SELECT DISTINCT user_id, client_id FROM named WHERE client_id <> ''),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM devices a JOIN devices b USING (client_id)
),
users AS (
    SELECT user_id, sum(ecommerce.purchase.value)
               FILTER (event = 'purchase' AND isfinite(ecommerce.purchase.value)) AS spend
    FROM named
    GROUP BY user_id
),
reached(origin, user_id) AS (
    SELECT user_id, user_id FROM users
    UNION
    SELECT origin, other FROM reached JOIN links USING (user_id) WHERE other > origin
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_users,
       coalesce(sum(spend) OVER (PARTITION BY group_id), 0) AS group_spend
FROM users JOIN (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY ALL) USING (user_id)
