SELECT
    country_name,
    sum(total_amount)::DECIMAL(20, 4) AS sales_amount,
    (rank() OVER (ORDER BY sales_amount DESC))::INTEGER AS sales_rank,
    sales_amount::DOUBLE / nullif(sum(sales_amount) OVER (), 0)::DOUBLE AS sales_share,
    as_of
FROM {{recent_sale_lines}}
GROUP BY country_name, as_of
