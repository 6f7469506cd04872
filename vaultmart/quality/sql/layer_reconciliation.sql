WITH psa AS (SELECT *, strftime(invoice_date, '%Y-%m') AS invoice_month FROM {{psa_build}}),
staged AS (
    SELECT
        invoice_month, count(*) AS staged_rows, sum(total_amount)::DECIMAL(20, 4) AS staged_amount
    FROM psa
    GROUP BY invoice_month
),
vault AS (
    SELECT invoice_month, count(*) AS vault_rows, sum(total_amount)::DECIMAL(20, 4) AS vault_amount
    FROM {{sat_invoice}}
    JOIN (SELECT DISTINCT hub_invoice_hash_key, invoice_month FROM psa) USING (hub_invoice_hash_key)
    GROUP BY invoice_month
),
marts AS (
    SELECT
        sales_month AS invoice_month,
        count(*) FILTER (source_table = 'fact_sales') AS sales_rows,
        count(*) FILTER (source_table = 'fact_sale_returns') AS return_rows,
        count(*) FILTER (source_table = 'anomaly_customer_invoices') AS unknown_rows,
        sum(total_amount)::DECIMAL(20, 4) AS mart_amount
    FROM {{trade_lines}}
    GROUP BY sales_month
)
SELECT *, sales_rows + return_rows + unknown_rows - vault_rows AS extra_rows
FROM staged
JOIN vault USING (invoice_month)
JOIN marts USING (invoice_month)
