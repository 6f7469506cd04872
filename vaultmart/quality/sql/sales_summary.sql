SELECT
    sales_date,
    min(total_amount)::DOUBLE AS min_total_amount,
    max(total_amount)::DOUBLE AS max_total_amount,
    median(total_amount::DECIMAL(18, 5))::DOUBLE AS median_total_amount,
    sum(total_amount)::DOUBLE / count(*) AS avg_total_amount,
    sum(total_amount)::DOUBLE AS volume
FROM {{sale_lines}}
GROUP BY sales_date
