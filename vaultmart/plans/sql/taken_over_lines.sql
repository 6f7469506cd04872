-- The rows of the six line tables after loading all raw lines into the stored vault.
WITH stored AS (
    SELECT 'hub_invoice' AS table_name, hub_invoice_hash_key AS own_key, * FROM stored_hub_invoice
    UNION ALL BY NAME
    SELECT 'sat_invoice' AS table_name, hub_invoice_hash_key AS own_key, * FROM stored_sat_invoice
    UNION ALL BY NAME
    SELECT * EXCLUDE (version) REPLACE (replace(table_name, 'stored_link', 'link_invoice') AS table_name)
    FROM {{stored_vault_keys}}
    WHERE other_key IS NOT NULL
),
offered AS (
    SELECT
        hub_name AS table_name, hash_key AS own_key, hash_key AS hub_invoice_hash_key,
        business_key AS invoice_no, invoice_date, load_datetime
    FROM {{vault_load_hubs}}
    WHERE hub_name = 'hub_invoice'
    UNION ALL BY NAME
    SELECT 'sat_invoice' AS table_name, hub_invoice_hash_key AS own_key, * FROM {{sat_invoice}}
    UNION ALL BY NAME
    FROM {{vault_load_links}} AS links (table_name, own_key, hub_invoice_hash_key, other_key)
    WHERE table_name <> 'link_customer_country'
)
FROM stored UNION ALL BY NAME FROM offered ANTI JOIN stored USING (table_name, own_key)
