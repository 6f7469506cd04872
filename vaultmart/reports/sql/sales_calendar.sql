-- Every date from the oldest to the newest sale.
SELECT unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE AS as_of
FROM {{sale_lines}}
