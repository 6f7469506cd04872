WITH current_values AS (
    SELECT DISTINCT ON (hub_invoice_hash_key) *
    FROM stored_sat_invoice
    ORDER BY
        effective_from DESC, load_datetime DESC, quantity, unit_price, total_amount, return_status
)
SELECT DISTINCT
    CASE
        WHEN hub_customer_hash_key = sha256('0')[:32]::UUID::VARCHAR
            THEN 'anomaly_customer_invoices'
        WHEN return_status = 'Normal' THEN 'fact_sales'
        WHEN return_status = 'Return' THEN 'fact_sale_returns'
    END AS target_table,
    hub_invoice_hash_key AS sale_id,
    invoice_no,
    hub_product_hash_key AS product_key,
    hub_customer_hash_key AS customer_key,
    hub_time_hash_key AS time_key,
    hub_country_hash_key AS country_key,
    quantity,
    unit_price,
    total_amount
FROM current_values
JOIN stored_hub_invoice USING (hub_invoice_hash_key)
JOIN stored_link_product USING (hub_invoice_hash_key)
JOIN stored_link_customer USING (hub_invoice_hash_key)
JOIN stored_link_time USING (hub_invoice_hash_key)
JOIN stored_link_country USING (hub_invoice_hash_key)
WHERE target_table IS NOT NULL
