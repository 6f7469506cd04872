SELECT * FROM {{fact_sales}} WHERE unit_price <= 0 OR quantity > 1000
