WITH customers AS (
    SELECT
        customer_id,
        (max(max(sales_date)) OVER () - max(sales_date))::INTEGER AS recency_days,
        count(DISTINCT invoice_no) AS frequency,
        sum(total_amount)::DECIMAL(20, 4) AS monetary,
        count(*) OVER () AS n
    FROM {{sale_lines}}
    GROUP BY customer_id
)
SELECT
    * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n)::INTEGER AS m_score
FROM customers
