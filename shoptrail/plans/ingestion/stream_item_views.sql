-- DuckDB spells doubles without an exponent from 0.0001 to below 1e16; this holds for such prices.
SELECT message_id, event_datetime, event, user_id, client_id, page, page_previous,
       i.item_name, i.item_id::VARCHAR AS item_id,
       regexp_replace((i.price + 0.0)::VARCHAR, '\.0$', '') AS price,
       i.item_brand, i.item_category, i.item_category_2, i.item_category_3, i.item_category_4,
       i.item_variant, i.item_list_name, i.item_list_id, i.quantity::VARCHAR AS quantity
FROM (SELECT *, ecommerce.items[1] AS i FROM (${topic_events}))
WHERE event = 'view_item'
