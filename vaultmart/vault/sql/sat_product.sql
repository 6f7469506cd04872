SELECT DISTINCT ON (hub_product_hash_key)
    hub_product_hash_key,
    description,
    load_datetime AS effective_from,
    load_datetime,
    record_source
FROM {{psa_build}}
ORDER BY description IS NULL, invoice_date DESC, description
