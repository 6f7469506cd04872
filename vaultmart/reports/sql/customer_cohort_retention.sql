WITH sales AS (
    SELECT
        *,
        min(sales_date) OVER (PARTITION BY customer_id) AS first_date,
        strftime(first_date, '%Y-%m') AS cohort_month,
        date_diff('month', first_date, sales_date)::INTEGER AS months_since,
        date_diff('month', first_date, max(sales_date) OVER ()) AS age
    FROM {{sale_lines}}
),
grid AS (
    SELECT
        cohort_month,
        unnest(generate_series(0, max(age)))::INTEGER AS months_since,
        count(DISTINCT customer_id) AS cohort_size
    FROM sales
    GROUP BY cohort_month
)
SELECT
    grid.*,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 4) AS sales_amount
FROM grid
LEFT JOIN sales USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
