SELECT
    sales_date,
    sum(total_amount)::DECIMAL(20, 4) AS sales_amount,
    sum(quantity)::BIGINT AS units,
    count(*) AS line_count,
    count(DISTINCT invoice_no) AS invoice_count,
    count(DISTINCT customer_id) AS customer_count
FROM {{sale_lines}}
GROUP BY sales_date
