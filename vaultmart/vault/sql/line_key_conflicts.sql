SELECT
    hub_invoice_hash_key,
    count(*) AS staged_rows,
    count(DISTINCT (invoice_no, stock_code)) AS business_keys,
    count(DISTINCT (quantity, unit_price, total_amount, return_status)) AS value_sets,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT country) AS countries,
    count(DISTINCT return_status) = 2 AS mixed_status
FROM {{psa_build}}
GROUP BY hub_invoice_hash_key
HAVING greatest(business_keys, value_sets, customers, countries) > 1
