WITH offered AS {{line_offers}},
kept AS (SELECT DISTINCT ON (hub_invoice_hash_key) * FROM offered ORDER BY delivered_at)
SELECT
    hub_invoice_hash_key,
    offered.delivered_at,
    kept.quantity AS kept_quantity,
    offered.quantity AS offered_quantity,
    kept.unit_price AS kept_unit_price,
    offered.unit_price AS offered_unit_price,
    kept.return_status AS kept_status,
    offered.return_status AS offered_status,
    (offered.total_amount - kept.total_amount)::DECIMAL(20, 4) AS amount_change
FROM offered
JOIN kept USING (hub_invoice_hash_key)
WHERE (offered.quantity, offered.unit_price, offered.total_amount, offered.return_status)
    <> (kept.quantity, kept.unit_price, kept.total_amount, kept.return_status)
