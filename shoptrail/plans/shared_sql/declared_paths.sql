-- The paths of the wire format, with the kind of value that each takes.
SELECT prefix || unnest(names) AS path, kind
FROM (VALUES
    ('', 'STRING', ['event_datetime', 'event', 'user_id', 'client_id', 'page', 'page_previous']),
    ('ecommerce', 'OBJECT', ['', '.items[]', '.purchase', '.purchase.items[]']),
    ('ecommerce.', 'ARRAY', ['items', 'purchase.items']),
    ('ecommerce.items[].', 'BIGINT', ['index', 'item_id', 'quantity']),
    ('ecommerce.items[].', 'DOUBLE', ['price']),
    ('ecommerce.items[].', 'STRING', [
        'item_name', 'item_list_name', 'item_list_id', 'item_variant', 'item_brand',
        'item_category', 'item_category_2', 'item_category_3', 'item_category_4']),
    ('ecommerce.purchase.', 'DOUBLE', ['tax', 'shipping', 'value']),
    ('ecommerce.purchase.', 'STRING', ['coupon', 'affiliation', 'currency', 'transaction_id']),
    ('ecommerce.purchase.items[].', 'BIGINT', ['item_id', 'quantity']),
    ('ecommerce.purchase.items[].', 'DOUBLE', ['item_price']),
    ('ecommerce.purchase.items[].', 'STRING', [
        'item_coupon', 'item_variant', 'item_category', 'item_name', 'item_brand'])
) AS fields(prefix, kind, names)
