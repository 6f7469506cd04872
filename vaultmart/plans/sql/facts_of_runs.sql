-- The fact rows after loading the keyed lines in "runs" by their run_no, each with its first run.
WITH lines AS (SELECT hub_invoice_hash_key AS sale_id, * FROM runs),
first_offers AS (FROM lines QUALIFY run_no = min(run_no) OVER (PARTITION BY sale_id)),
satellite AS (
    SELECT DISTINCT ON (sale_id)
        sale_id, invoice_date, quantity, unit_price, total_amount, return_status
    FROM first_offers
    ORDER BY quantity, unit_price, total_amount, return_status
)
SELECT
    satellite.*,
    customer_id = 0 AS is_unknown,
    customer_id <> 0 AND return_status = 'Normal' AS is_sale,
    greatest(product_run, buyer_run, country_run) AS since_run
FROM satellite
JOIN (SELECT DISTINCT sale_id, invoice_no FROM first_offers) USING (sale_id)
JOIN (SELECT sale_id, stock_code, min(run_no) AS product_run FROM lines GROUP BY ALL) USING (sale_id)
JOIN (SELECT sale_id, customer_id, min(run_no) AS buyer_run FROM lines GROUP BY ALL) USING (sale_id)
JOIN (SELECT sale_id, country, min(run_no) AS country_run FROM lines GROUP BY ALL) USING (sale_id)
