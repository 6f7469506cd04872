SELECT
    sales_date,
    country_name,
    count(*) FILTER (customer_id = 0) AS unknown_rows,
    count(*) FILTER (customer_id <> 0) AS known_rows,
    unknown_rows / nullif(known_rows, 0) AS missing_customer_id_ratio,
    count(*) FILTER (source_table = 'fact_sales' AND unit_price <= 0) AS anomaly_unit_price_count,
    count(*) FILTER (source_table = 'fact_sales' AND quantity > 1000) AS anomaly_quantity_count
FROM {{trade_lines}}
GROUP BY sales_date, country_name
