WITH offers (table_name, stored_key, line_key, other_hub_key, load_datetime, record_source) AS (
    SELECT 'stored_link_product', * FROM stored_link_product
    UNION ALL SELECT 'stored_link_customer', * FROM stored_link_customer
    UNION ALL SELECT 'stored_link_time', * FROM stored_link_time
    UNION ALL SELECT 'stored_link_country', * FROM stored_link_country
    UNION ALL
    SELECT
        'stored_link_time',
        NULL,
        hub_invoice_hash_key,
        sha256(invoice_date::VARCHAR)[:32]::UUID::VARCHAR,
        load_datetime,
        record_source
    FROM stored_hub_invoice ANTI JOIN stored_link_time USING (hub_invoice_hash_key)
    QUALIFY row_number() OVER (
        PARTITION BY hub_invoice_hash_key
        ORDER BY load_datetime, invoice_date, invoice_no, record_source
    ) = 1
)
SELECT DISTINCT ON (table_name, line_key, other_hub_key)
    table_name,
    sha256(line_key || other_hub_key)[:32]::UUID::VARCHAR AS link_hash_key,
    line_key AS hub_invoice_hash_key,
    other_hub_key,
    load_datetime,
    record_source,
    count(stored_key) OVER relation AS stored_rows,
    CASE
        WHEN stored_rows = 0 THEN 'restored'
        WHEN bool_or(stored_key <> link_hash_key) OVER relation THEN 'rekeyed'
        ELSE 'kept'
    END AS action
FROM offers
WINDOW relation AS (PARTITION BY table_name, line_key, other_hub_key)
ORDER BY stored_key IS NULL, load_datetime, record_source
