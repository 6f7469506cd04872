WITH priced AS (SELECT * FROM {{sale_lines}} WHERE unit_price > 0),
usual AS (
    SELECT stock_code, median(unit_price::DECIMAL(18, 5)) AS middle
    FROM priced
    GROUP BY stock_code
    HAVING count(*) >= 10
)
SELECT
    sale_id,
    invoice_no,
    product_key,
    customer_key,
    country_key,
    unit_price,
    middle::DOUBLE AS median_price,
    if(unit_price > middle, 'high', 'low') AS direction
FROM priced
JOIN usual USING (stock_code)
WHERE unit_price > 5 * middle OR 5 * unit_price < middle
