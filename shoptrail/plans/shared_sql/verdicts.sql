-- The typed event and the first broken rule of each row of payloads(id, data).
-- Of a repeated key DuckDB reads the first, so this holds for payloads without one.
WITH objects AS (
    SELECT id, data::JSON AS doc
    FROM payloads
    WHERE CASE WHEN ${is_strict_json} THEN json_type(data) = 'OBJECT' END
),
declared AS (${declared_paths}),
nodes AS (
    SELECT o.id, regexp_replace(n.fullkey[3:], '\[\d+\]', '[]', 'g') AS path, n.type,
           n.atom ->> '$' AS text
    FROM objects o, json_tree(o.doc) n
    WHERE n.type <> 'NULL'
),
misfits AS (
    SELECT id
    FROM nodes JOIN declared USING (path)
    WHERE NOT coalesce(CASE kind
        WHEN 'STRING' THEN type NOT IN ('OBJECT', 'ARRAY')
        WHEN 'BIGINT' THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) NOT NULL
        WHEN 'DOUBLE' THEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                           AND isfinite(try_cast(text AS DOUBLE))
        ELSE type = kind END, false)
),
typed AS (
    SELECT id,
           CASE WHEN regexp_full_match(doc ->> 'event_datetime',
                                       '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
                     AND NOT starts_with(doc ->> 'event_datetime', '0000')
                THEN try_strptime(doc ->> 'event_datetime', '%Y-%m-%d %H:%M:%S') END AS event_datetime,
           doc ->> 'event' AS event, doc ->> 'user_id' AS user_id, doc ->> 'client_id' AS client_id,
           doc ->> 'page' AS page, doc ->> 'page_previous' AS page_previous,
           json_transform(doc -> 'ecommerce', '{
               "items": [{
                   "index": "BIGINT", "item_id": "BIGINT", "item_name": "VARCHAR",
                   "item_list_name": "VARCHAR", "item_list_id": "VARCHAR", "price": "DOUBLE",
                   "item_variant": "VARCHAR", "quantity": "BIGINT", "item_brand": "VARCHAR",
                   "item_category": "VARCHAR", "item_category_2": "VARCHAR",
                   "item_category_3": "VARCHAR", "item_category_4": "VARCHAR"}],
               "purchase": {
                   "items": [{
                       "item_coupon": "VARCHAR", "quantity": "BIGINT", "item_variant": "VARCHAR",
                       "item_category": "VARCHAR", "item_name": "VARCHAR", "item_id": "BIGINT",
                       "item_brand": "VARCHAR", "item_price": "DOUBLE"}],
                   "coupon": "VARCHAR", "tax": "DOUBLE", "shipping": "DOUBLE", "value": "DOUBLE",
                   "affiliation": "VARCHAR", "currency": "VARCHAR", "transaction_id": "VARCHAR"}
           }') AS ecommerce
    FROM objects
)
SELECT p.id, t.* EXCLUDE (id),
       CASE WHEN t.id IS NULL THEN 'bad_json'
            WHEN t.event_datetime IS NULL THEN 'bad_timestamp'
            WHEN t.event IS NULL OR t.user_id IS NULL THEN 'missing_required'
            WHEN p.id IN (SELECT id FROM misfits) THEN 'bad_type' END AS reject_reason,
       t.event NOT NULL AND t.user_id NOT NULL
           AND p.id NOT IN (SELECT id FROM misfits) AS sound_but_for_time
FROM payloads p LEFT JOIN typed t ON p.id = t.id
