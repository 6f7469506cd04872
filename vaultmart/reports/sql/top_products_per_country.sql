SELECT
    country_name,
    sales_month,
    (row_number() OVER (market ORDER BY sum(total_amount) DESC, stock_code))::INTEGER AS sales_rank,
    stock_code,
    sum(total_amount)::DECIMAL(20, 4) AS sales_amount,
    sales_amount::DOUBLE / nullif(sum(sales_amount) OVER market, 0)::DOUBLE AS sales_share
FROM {{sale_lines}}
GROUP BY country_name, sales_month, stock_code
WINDOW market AS (PARTITION BY country_name, sales_month)
QUALIFY sales_rank <= 10
