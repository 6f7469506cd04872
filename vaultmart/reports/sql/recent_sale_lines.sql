-- The sales of the 30 dates that end with the newest.
SELECT *, max(sales_date) OVER () AS as_of
FROM {{sale_lines}}
QUALIFY sales_date > as_of - 30
