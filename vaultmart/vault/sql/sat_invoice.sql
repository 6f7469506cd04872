SELECT DISTINCT ON (hub_invoice_hash_key)
    hub_invoice_hash_key,
    quantity,
    unit_price,
    total_amount,
    return_status,
    load_datetime AS effective_from,
    load_datetime,
    record_source
FROM {{psa_build}}
ORDER BY quantity, unit_price, total_amount, return_status
