WITH touched AS (
    SELECT DISTINCT invoice_date::DATE AS sales_date
    FROM {{clean_lines}}
    WHERE delivered_at >= TIMESTAMP '2023-12-01'
),
stored AS (
    SELECT sales_date, sum(total_amount)::DOUBLE AS old_volume
    FROM {{sale_lines_of_previous_run}}
    GROUP BY sales_date
)
SELECT *
FROM touched
LEFT JOIN stored USING (sales_date)
LEFT JOIN {{sales_summary}} USING (sales_date)
