WITH amounts AS (
    SELECT stock_code, sum(total_amount)::DECIMAL(20, 4) AS sales_amount
    FROM {{sale_lines}}
    GROUP BY stock_code
    HAVING sales_amount > 0
),
ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS sales_rank,
        sum(sales_amount) OVER best_first AS cumulative,
        sum(sales_amount) OVER () AS total
    FROM amounts
    WINDOW best_first AS (ORDER BY sales_amount DESC, stock_code)
)
SELECT
    stock_code,
    sales_amount,
    sales_rank,
    cumulative::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN 100 * (cumulative - sales_amount) < 80 * total THEN 'A'
        WHEN 100 * (cumulative - sales_amount) < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
