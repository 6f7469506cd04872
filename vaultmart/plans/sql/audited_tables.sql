-- Rows, amounts and findings of the tables that follow from "line_tables" and "hubs".
WITH lines AS (SELECT DISTINCT hub_invoice_hash_key FROM line_tables WHERE table_name = 'hub_invoice'),
expected AS (
    FROM lines, {{warehouse_tables}} WHERE table_name LIKE 'link_invoice%' OR table_name = 'sat_invoice'
),
problems AS (
    SELECT table_name, 'missing', hub_invoice_hash_key
    FROM expected ANTI JOIN line_tables USING (table_name, hub_invoice_hash_key)
    UNION
    SELECT table_name, 'orphan', hub_invoice_hash_key
    FROM line_tables ANTI JOIN lines USING (hub_invoice_hash_key)
    UNION
    SELECT table_name, 'repeated', hub_invoice_hash_key
    FROM line_tables
    WHERE table_name <> 'sat_invoice'
    QUALIFY count(*) OVER (PARTITION BY table_name, own_key) > 1
    UNION
    SELECT table_name, 'bad_hash', hub_invoice_hash_key
    FROM line_tables
    WHERE own_key <> sha256(hub_invoice_hash_key || other_key)[:32]::UUID::VARCHAR
),
entries (table_name, is_row, amount) AS (
    SELECT table_name, false, NULL FROM problems
    UNION ALL SELECT table_name, false, NULL FROM {{dangling_keys}}
    UNION ALL SELECT table_name, true, total_amount FROM {{facts_of_line_tables}}
    UNION ALL
    SELECT unnest(['hub_time', 'sat_time', 'dim_time']), true, NULL FROM hubs WHERE hub_name = 'hub_time'
    UNION ALL
    SELECT table_name, true, total_amount
    FROM line_tables
    QUALIFY table_name <> 'sat_invoice' OR 1 = row_number() OVER (
        PARTITION BY table_name, own_key
        ORDER BY effective_from DESC, load_datetime DESC, quantity, unit_price, total_amount
    )
)
SELECT
    table_name,
    count(*) FILTER (is_row) AS row_count,
    count(*) FILTER (NOT is_row) AS findings,
    if(has_amounts, coalesce(sum(amount), 0), NULL)::DECIMAL(20, 4) AS amount_sum
FROM {{warehouse_tables}} LEFT JOIN entries USING (table_name)
WHERE regexp_matches(table_name, '_invoice|_time|^fact_')
GROUP BY table_name, has_amounts
