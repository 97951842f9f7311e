WITH stored AS (
    SELECT message_id, event, user_id, client_id, page,
           ecommerce.purchase.currency, ecommerce.purchase.coupon
    FROM (${stored_once})
),
stripped AS (
    SELECT message_id,
           nullif(regexp_replace(COLUMNS(* EXCLUDE message_id), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '')
    FROM (SELECT * REPLACE (regexp_extract(page, '^[^?#]*') AS page) FROM stored)
),
cleaned AS (
    SELECT message_id, translate(event, capitals, lower(capitals)) AS event, user_id, client_id, page,
           translate(currency, lower(capitals), capitals) AS currency,
           translate(coupon, lower(capitals), capitals) AS coupon
    FROM (SELECT *, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals FROM stripped)
)
SELECT c.*, c IS DISTINCT FROM s AS changed
FROM cleaned c JOIN stored s ON c.message_id = s.message_id
WHERE c.event NOT NULL AND c.user_id NOT NULL
