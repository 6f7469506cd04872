SELECT
    *,
    count(*) OVER (PARTITION BY hub_invoice_hash_key, effective_from) - 1 AS replaced_rows,
    effective_from = max(effective_from) OVER (PARTITION BY hub_invoice_hash_key) AS is_current
FROM stored_sat_invoice
QUALIFY row_number() OVER (
    PARTITION BY hub_invoice_hash_key, effective_from
    ORDER BY load_datetime DESC, quantity, unit_price, total_amount, return_status, record_source
) = 1
