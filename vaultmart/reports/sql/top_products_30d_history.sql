WITH ranked AS (
    SELECT
        as_of,
        row_number() OVER (PARTITION BY as_of ORDER BY sum(total_amount) DESC, stock_code)::INTEGER
            AS sales_rank,
        stock_code,
        sum(total_amount)::DECIMAL(20, 4) AS sales_amount
    FROM {{sales_calendar}}
    JOIN {{sale_lines}} ON sales_date BETWEEN as_of - 29 AND as_of
    GROUP BY as_of, stock_code
    QUALIFY sales_rank <= 10
)
SELECT today.*, yesterday.sales_rank AS previous_rank
FROM ranked AS today
LEFT JOIN ranked AS yesterday
    ON yesterday.stock_code = today.stock_code AND yesterday.as_of = today.as_of - 1
