WITH offers AS {{line_offers}},
target AS (
    SELECT DISTINCT ON (hub_invoice_hash_key) *
    FROM offers
    WHERE delivered_at < TIMESTAMP '2023-07-01'
    ORDER BY delivered_at DESC
),
merged AS (SELECT DISTINCT ON (hub_invoice_hash_key) * FROM offers ORDER BY delivered_at DESC)
SELECT
    merged.*,
    CASE
        WHEN target.delivered_at IS NULL THEN 'inserted'
        WHEN (merged.quantity, merged.unit_price, merged.total_amount, merged.return_status)
            <> (target.quantity, target.unit_price, target.total_amount, target.return_status)
            THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM merged
LEFT JOIN target USING (hub_invoice_hash_key)
