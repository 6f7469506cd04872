SELECT
    * EXCLUDE (delivered_at),
    count(*) OVER (PARTITION BY invoice_no, stock_code, invoice_date) AS copies
FROM {{clean_lines}}
QUALIFY row_number() OVER (
    PARTITION BY invoice_no, stock_code, invoice_date
    ORDER BY
        quantity, unit_price, customer_id, country, description NULLS LAST, total_amount,
        return_status
) = 1
