SELECT
    (row_number() OVER (ORDER BY sum(total_amount) DESC, stock_code))::INTEGER AS sales_rank,
    stock_code,
    description,
    sum(total_amount)::DECIMAL(20, 4) AS sales_amount,
    sum(quantity)::BIGINT AS units,
    as_of
FROM {{recent_sale_lines}}
JOIN {{dim_product}} USING (stock_code)
GROUP BY stock_code, description, as_of
QUALIFY sales_rank <= 10
