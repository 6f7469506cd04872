WITH sales AS {{sale_lines}},
grid AS (
    SELECT country_name, as_of AS sales_date
    FROM (SELECT DISTINCT country_name FROM sales), {{sales_calendar}}
),
daily AS (
    SELECT country_name, sales_date, coalesce(sum(total_amount), 0)::DECIMAL(20, 4) AS sales_amount
    FROM grid
    LEFT JOIN sales USING (country_name, sales_date)
    GROUP BY country_name, sales_date
)
SELECT
    *,
    (sum(sales_amount) OVER last_week)::DOUBLE / count(*) OVER last_week AS avg_7d,
    (sum(sales_amount) OVER this_month)::DECIMAL(20, 4) AS month_to_date,
    (
        SELECT sales_amount
        FROM daily AS earlier
        WHERE earlier.country_name = daily.country_name
            AND earlier.sales_date = daily.sales_date - 364
    ) AS amount_last_year
FROM daily
WINDOW
    last_week AS (PARTITION BY country_name ORDER BY sales_date ROWS 6 PRECEDING),
    this_month AS (PARTITION BY country_name, date_trunc('month', sales_date) ORDER BY sales_date)
