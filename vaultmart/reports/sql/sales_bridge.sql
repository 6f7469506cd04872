WITH sold AS (
    SELECT
        date_trunc('month', sales_date) AS month,
        stock_code,
        sum(total_amount) AS amount,
        sum(quantity) AS units
    FROM {{sale_lines}}
    WHERE quantity > 0
    GROUP BY ALL
),
earlier AS (
    SELECT month + INTERVAL 1 YEAR AS month, stock_code, amount AS old_amount, units AS old_units
    FROM sold
)
SELECT
    strftime(month, '%Y-%m') AS sales_month,
    sum(old_amount)::DECIMAL(20, 4) AS amount_last_year,
    coalesce(sum(old_amount::DOUBLE / old_units * (units - old_units)), 0) AS volume_effect,
    coalesce(sum(amount - old_amount), 0)::DOUBLE - volume_effect AS price_effect,
    coalesce(sum(amount) FILTER (old_units IS NULL), 0)::DECIMAL(20, 4) AS new_products_effect,
    coalesce(-sum(old_amount) FILTER (units IS NULL), 0)::DECIMAL(20, 4) AS lost_products_effect,
    coalesce(sum(amount), 0)::DECIMAL(20, 4) AS sales_amount
FROM sold FULL JOIN earlier USING (month, stock_code)
GROUP BY month
HAVING month <= (SELECT max(month) FROM sold) AND count(old_units) > 0
