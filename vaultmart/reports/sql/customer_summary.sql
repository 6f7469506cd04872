WITH sales AS {{sale_lines}},
gaps AS (
    SELECT
        customer_id,
        sales_date - lag(sales_date) OVER (PARTITION BY customer_id ORDER BY sales_date) AS gap
    FROM (SELECT DISTINCT customer_id, sales_date FROM sales)
),
rhythm AS (SELECT customer_id, median(gap) AS median_gap_days FROM gaps GROUP BY customer_id),
home AS (
    SELECT customer_id, country_name AS main_country
    FROM sales
    GROUP BY customer_id, country_name
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY sum(total_amount) DESC, country_name
    ) = 1
),
sent_back AS (
    SELECT customer_id, sum(abs(total_amount)) AS returned
    FROM {{return_lines}}
    GROUP BY customer_id
)
SELECT
    customer_id,
    min(sales_date) AS first_sale_date,
    max(sales_date) AS last_sale_date,
    count(DISTINCT invoice_no) AS invoice_count,
    count(DISTINCT stock_code) AS product_count,
    sum(total_amount)::DECIMAL(20, 4) AS sales_amount,
    coalesce(returned, 0)::DECIMAL(20, 4) AS returned_amount,
    median_gap_days,
    main_country
FROM sales
JOIN rhythm USING (customer_id)
JOIN home USING (customer_id)
LEFT JOIN sent_back USING (customer_id)
GROUP BY ALL
