WITH purchases AS (SELECT DISTINCT customer_id, sales_date FROM {{sale_lines}}),
standing AS (
    SELECT as_of, customer_id, min(sales_date) = as_of AS is_new,
        bool_or(sales_date > as_of - 30) AS is_active,
        bool_or(sales_date BETWEEN as_of - 30 AND as_of - 1) AS was_active
    FROM {{sales_calendar}}
    JOIN purchases ON sales_date <= as_of
    GROUP BY as_of, customer_id
)
SELECT
    as_of,
    count(*) FILTER (is_active) AS active_customers,
    count(*) FILTER (is_new) AS new_customers,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS reactivated_customers,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_customers
FROM standing
GROUP BY as_of
