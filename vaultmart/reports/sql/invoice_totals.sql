SELECT
    source_table,
    invoice_no,
    min(invoice_time) AS invoice_time,
    count(*) AS line_count,
    count(DISTINCT stock_code) AS product_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(quantity)::BIGINT AS units,
    sum(total_amount)::DECIMAL(20, 4) AS invoice_amount,
    first(stock_code ORDER BY abs(total_amount) DESC, stock_code) AS top_stock_code
FROM {{trade_lines}}
GROUP BY source_table, invoice_no
