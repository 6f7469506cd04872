-- The keys in "line_tables" and their facts that neither the invoice hub nor "hubs" has.
WITH uses (table_name, hub, column_name, missing_key) AS (
    SELECT table_name, 'invoice', 'hub_invoice_hash_key', hub_invoice_hash_key FROM line_tables
    UNION ALL
    SELECT table_name, split_part(table_name, '_', 3) AS hub, 'hub_' || hub || '_hash_key', other_key
    FROM line_tables
    WHERE other_key IS NOT NULL
    UNION ALL
    SELECT table_name, hub, hub || '_key', key
    FROM (
        SELECT table_name, unnest(['product', 'customer', 'time', 'country']) AS hub, unnest(keys) AS key
        FROM {{facts_of_line_tables}}
    )
),
known AS (
    SELECT hub_name, hash_key FROM hubs
    UNION SELECT table_name, own_key FROM line_tables WHERE table_name = 'hub_invoice'
)
SELECT table_name, column_name, missing_key, count(*) AS row_count
FROM uses ANTI JOIN known ON hub_name = 'hub_' || hub AND hash_key = missing_key
GROUP BY ALL
