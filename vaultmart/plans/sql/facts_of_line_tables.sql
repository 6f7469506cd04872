-- The rows of both facts that "line_tables", shaped like taken_over_lines, give.
WITH current_values AS (
    SELECT DISTINCT ON (hub_invoice_hash_key) hub_invoice_hash_key AS line, total_amount, return_status
    FROM line_tables
    WHERE table_name = 'sat_invoice'
    ORDER BY
        effective_from DESC, load_datetime DESC, quantity, unit_price, total_amount, return_status
),
parts AS (
    SELECT DISTINCT table_name AS part, hub_invoice_hash_key AS line, coalesce(other_key, invoice_no) AS key
    FROM line_tables
)
SELECT
    if(return_status = 'Normal', 'fact_sales', 'fact_sale_returns') AS table_name,
    [product.key, customer.key, moment.key, country.key] AS keys,
    total_amount
FROM current_values
JOIN (FROM parts WHERE part = 'hub_invoice') USING (line)
JOIN (FROM parts WHERE part = 'link_invoice_product') AS product USING (line)
JOIN (FROM parts WHERE part = 'link_invoice_customer') AS customer USING (line)
JOIN (FROM parts WHERE part = 'link_invoice_time') AS moment USING (line)
JOIN (FROM parts WHERE part = 'link_invoice_country') AS country USING (line)
WHERE return_status IN ('Normal', 'Return') AND customer.key <> sha256('0')[:32]::UUID::VARCHAR
