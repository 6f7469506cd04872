WITH lines AS (
    SELECT
        *,
        source_table = 'fact_sales' AS is_sale,
        unnest([sales_month, sales_month[:4], 'all']) AS period
    FROM {{trade_lines}}
    WHERE customer_id <> 0
)
SELECT
    period,
    grouping(lines.country_name) = 1 AS all_countries,
    coalesce(lines.country_name, 'all') AS country_name,
    coalesce(sum(total_amount) FILTER (is_sale), 0)::DECIMAL(20, 4) AS sales_amount,
    coalesce(sum(abs(total_amount)) FILTER (NOT is_sale), 0)::DECIMAL(20, 4) AS returned_amount,
    (sales_amount - returned_amount)::DECIMAL(20, 4) AS net_amount,
    count(DISTINCT customer_id) FILTER (is_sale) AS customer_count
FROM lines
GROUP BY GROUPING SETS ((period, lines.country_name), (period))
