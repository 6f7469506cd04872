WITH stored AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, own_key, version) AS copies
    FROM {{stored_vault_keys}}
),
expected AS (
    SELECT DISTINCT
        unnest([
            'stored_link_product', 'stored_link_customer', 'stored_link_time',
            'stored_link_country', 'stored_sat_invoice'
        ]) AS table_name,
        hub_invoice_hash_key
    FROM stored_hub_invoice
)
SELECT table_name, 'missing' AS problem, hub_invoice_hash_key, 0::BIGINT AS row_count
FROM expected ANTI JOIN stored USING (table_name, hub_invoice_hash_key)
UNION ALL
SELECT table_name, 'orphan', hub_invoice_hash_key, count(*)
FROM stored ANTI JOIN stored_hub_invoice USING (hub_invoice_hash_key)
GROUP BY ALL
UNION ALL
SELECT table_name, 'repeated', hub_invoice_hash_key, count(*)
FROM stored
WHERE copies > 1
GROUP BY ALL
UNION ALL
SELECT table_name, 'bad_hash', hub_invoice_hash_key, count(*)
FROM stored
WHERE own_key <> sha256(hub_invoice_hash_key || other_key)[:32]::UUID::VARCHAR
GROUP BY ALL
