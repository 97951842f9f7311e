SELECT *, ${nearest_in_latest} = 1 AS anomaly
FROM (
    SELECT delivery_id, message_id,
           ecommerce.purchase.tax, ecommerce.purchase.shipping, ecommerce.purchase.value
    FROM (${push_verdicts})
    WHERE reject_reason IS NULL AND event = 'purchase'
) p
WHERE tax + shipping + value NOT NULL
