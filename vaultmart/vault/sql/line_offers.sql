-- The values that each delivery offers for each line.
SELECT DISTINCT ON (hub_invoice_hash_key, delivered_at)
    hub_invoice_hash_key, quantity, unit_price, total_amount, return_status, delivered_at
FROM {{keyed_lines}}
ORDER BY quantity, unit_price, total_amount, return_status
