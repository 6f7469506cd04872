SELECT
    source_table,
    sale_id,
    invoice_no,
    product_key,
    customer_key,
    time_key,
    country_key,
    quantity,
    unit_price,
    total_amount
FROM {{trade_lines}}
