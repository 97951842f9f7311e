WITH views AS (
    SELECT message_id, user_id, event_datetime, ecommerce.items[1] AS item
    FROM (${stored_once})
    WHERE event = 'view_item'
)
SELECT o.message_id, o.position, o.line.item_id, o.line.item_price * o.line.quantity AS line_value,
       v.message_id AS view_message_id, v.item.item_list_id
FROM (${order_lines}) o LEFT JOIN views v
    ON v.user_id = o.user_id AND v.item.item_id = o.line.item_id
    AND v.event_datetime BETWEEN o.event_datetime - INTERVAL 168 HOURS AND o.event_datetime
QUALIFY row_number() OVER (
    PARTITION BY o.message_id, o.position ORDER BY v.event_datetime DESC, v.message_id DESC) = 1
