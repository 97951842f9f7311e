WITH purchases AS (
    SELECT ecommerce.purchase AS p, false AS is_new FROM (${stored_once}) WHERE event = 'purchase'
    UNION ALL
    SELECT DISTINCT ON (message_id) ecommerce.purchase, true
    FROM (${topic_events})
    WHERE event = 'purchase' AND message_id NOT IN (SELECT message_id FROM click_events)
),
amounts AS (
    SELECT * FROM (
        SELECT is_new, unnest(['tax', 'shipping', 'value']) AS feature,
               unnest([p.tax, p.shipping, p.value]) AS amount
        FROM purchases
    ) WHERE isfinite(amount)
),
features AS (
    SELECT feature, count(*) FILTER (NOT is_new) AS n, count(*) FILTER (is_new) AS m,
           list(amount ORDER BY amount) FILTER (NOT is_new) AS ranked
    FROM amounts
    GROUP BY feature
    HAVING n > 0
),
binned AS (
    SELECT feature, is_new, 1 + len([edge FOR edge IN edges IF edge < amount]) AS bin
    FROM amounts
    JOIN (SELECT feature, [ranked[(j * n + 9) // 10] FOR j IN range(1, 10)] AS edges FROM features)
        USING (feature)
),
counts AS (
    SELECT feature, bin, count(*) FILTER (NOT is_new) AS base_rows,
           count(*) FILTER (is_new) AS new_rows,
           (base_rows + 1) / (n + 10) AS p, (new_rows + 1) / (m + 10) AS q
    FROM (SELECT feature, n, m, unnest(range(1, 11)) AS bin FROM features)
    LEFT JOIN binned USING (feature, bin)
    GROUP BY feature, bin, n, m
)
SELECT feature, bin::INT AS bin, base_rows, new_rows, (q - p) * ln(q / p) AS drift FROM counts
