SELECT DISTINCT
    unnest(['hub_invoice', 'hub_product', 'hub_customer', 'hub_time', 'hub_country']) AS hub_name,
    unnest([
        hub_invoice_hash_key, hub_product_hash_key, hub_customer_hash_key, hub_time_hash_key,
        hub_country_hash_key
    ]) AS hash_key,
    unnest([invoice_no, stock_code, customer_id::VARCHAR, psa.invoice_date::VARCHAR, country])
        AS business_key,
    unnest([psa.invoice_date]) AS invoice_date,
    load_datetime,
    record_source
FROM {{psa_build}} AS psa
