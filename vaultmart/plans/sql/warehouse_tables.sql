-- The 25 tables of the data model, and whether they hold exact line amounts.
WITH tables AS (
    SELECT 'raw' AS layer, unnest(['raw_retail', 'psa']) AS table_name
    UNION ALL
    SELECT 'vault', unnest([
        'hub_invoice', 'hub_product', 'hub_customer', 'hub_time', 'hub_country',
        'link_invoice_product', 'link_invoice_customer', 'link_invoice_time',
        'link_invoice_country', 'link_customer_country', 'sat_invoice', 'sat_product', 'sat_time'
    ])
    UNION ALL
    SELECT 'marts', unnest([
        'dim_product', 'dim_customer', 'dim_time', 'dim_country', 'fact_sales', 'fact_sale_returns'
    ])
    UNION ALL
    SELECT 'quality', unnest([
        'anomaly_customer_invoices', 'anomaly_invoice', 'data_quality', 'sales_summary'
    ])
)
SELECT *, regexp_matches(table_name, '^(psa|sat_invoice|fact_|anomaly_)') AS has_amounts FROM tables
