-- The rows of all three fact tables, with their keys and the values behind them.
WITH psa AS (SELECT hub_invoice_hash_key AS sale_id, * FROM {{psa_build}}),
winners AS (
    SELECT DISTINCT ON (sale_id)
        sale_id,
        hub_time_hash_key AS time_key,
        invoice_date AS invoice_time,
        invoice_date::DATE AS sales_date,
        strftime(invoice_date, '%Y-%m') AS sales_month,
        quantity,
        unit_price,
        total_amount,
        return_status
    FROM psa
    ORDER BY quantity, unit_price, total_amount, return_status
),
numbers AS (SELECT DISTINCT sale_id, invoice_no FROM psa),
products AS (SELECT DISTINCT sale_id, hub_product_hash_key AS product_key, stock_code FROM psa),
customers AS (SELECT DISTINCT sale_id, hub_customer_hash_key AS customer_key, customer_id FROM psa),
countries AS (
    SELECT DISTINCT sale_id, hub_country_hash_key AS country_key, country AS country_name FROM psa
)
SELECT
    CASE
        WHEN customer_id = 0 THEN 'anomaly_customer_invoices'
        WHEN return_status = 'Normal' THEN 'fact_sales'
        ELSE 'fact_sale_returns'
    END AS source_table,
    * EXCLUDE (return_status)
FROM winners
JOIN numbers USING (sale_id)
JOIN products USING (sale_id)
JOIN customers USING (sale_id)
JOIN countries USING (sale_id)
