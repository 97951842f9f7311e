WITH viewers AS (
    SELECT user_id, count(*) AS view_rows, count(DISTINCT ecommerce.items[1].item_id) AS viewed_items,
           max(event_datetime) AS last_view
    FROM (${topic_events})
    WHERE event = 'view_item'
    GROUP BY user_id
),
spenders AS (
    SELECT user_id, count(*) AS spend_rows, arg_max(summed_value, purchase_count) AS summed_value
    FROM (${spend_log})
    GROUP BY user_id
)
SELECT user_id, coalesce(view_rows, 0) AS view_rows, coalesce(viewed_items, 0) AS viewed_items,
       last_view, coalesce(spend_rows, 0) AS spend_rows, summed_value
FROM viewers FULL JOIN spenders USING (user_id)
