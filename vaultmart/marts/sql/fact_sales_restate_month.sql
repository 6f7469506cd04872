WITH stored AS (SELECT sales_month, total_amount FROM {{sale_lines_of_previous_run}}),
states AS (
    SELECT *, false AS is_after FROM stored
    UNION ALL
    SELECT *, true FROM stored WHERE sales_month <> '2023-11'
    UNION ALL
    SELECT sales_month, total_amount, true FROM {{sale_lines}} WHERE sales_month = '2023-11'
)
SELECT
    sales_month,
    count(*) FILTER (NOT is_after) AS rows_before,
    coalesce(sum(total_amount) FILTER (NOT is_after), 0)::DECIMAL(20, 4) AS amount_before,
    count(*) FILTER (is_after) AS rows_after,
    coalesce(sum(total_amount) FILTER (is_after), 0)::DECIMAL(20, 4) AS amount_after
FROM states
GROUP BY sales_month
