-- Every row of the stored vault with its own key, its line key and what else identifies it.
SELECT
    'stored_hub_invoice' AS table_name,
    hub_invoice_hash_key AS own_key,
    hub_invoice_hash_key,
    NULL::VARCHAR AS other_key,
    NULL::TIMESTAMP AS version
FROM stored_hub_invoice
UNION ALL
SELECT 'stored_link_product', COLUMNS('_hash_key$'), NULL FROM stored_link_product
UNION ALL
SELECT 'stored_link_customer', COLUMNS('_hash_key$'), NULL FROM stored_link_customer
UNION ALL
SELECT 'stored_link_time', COLUMNS('_hash_key$'), NULL FROM stored_link_time
UNION ALL
SELECT 'stored_link_country', COLUMNS('_hash_key$'), NULL FROM stored_link_country
UNION ALL
SELECT 'stored_sat_invoice', hub_invoice_hash_key, hub_invoice_hash_key, NULL, effective_from
FROM stored_sat_invoice
