WITH lines AS (
    SELECT *, source_table = 'fact_sales' AS is_sale FROM {{trade_lines}} WHERE customer_id <> 0
)
SELECT
    stock_code,
    description,
    sum(if(is_sale, quantity, 0))::BIGINT AS sold_units,
    sum(if(is_sale, total_amount, 0))::DECIMAL(20, 4) AS sales_amount,
    sum(if(is_sale, 0, abs(quantity::BIGINT)))::BIGINT AS returned_units,
    sum(if(is_sale, 0, abs(total_amount)))::DECIMAL(20, 4) AS returned_amount,
    returned_units / nullif(sold_units, 0) AS return_rate
FROM lines
JOIN {{dim_product}} USING (stock_code)
GROUP BY stock_code, description
