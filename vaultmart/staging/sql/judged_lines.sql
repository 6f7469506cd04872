-- Each raw line with its converted values and the names of the rules that it breaks.
WITH converted AS (
    SELECT
        *,
        try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS invoice_time,
        TRY_CAST(unit_price::VARCHAR AS DECIMAL(18, 4)) AS price,
        TRY_CAST((quantity * unit_price)::VARCHAR AS DECIMAL(18, 4)) AS total
    FROM raw_lines
)
SELECT
    *,
    stock_code IS NULL OR invoice_date IS NULL AS dropped,
    [
        rule FOR rule IN CASE WHEN dropped THEN [
            if(invoice_date IS NULL, 'null_invoice_date', NULL),
            if(stock_code IS NULL, 'null_stock_code', NULL)
        ] ELSE [
            if(
                strftime(invoice_time, '%Y-%m-%d %H:%M:%S') = invoice_date
                    AND year(invoice_time) BETWEEN 1900 AND 2299,
                NULL,
                'bad_invoice_date'
            ),
            if(quantity * unit_price IS NULL OR abs(total) < 1000000, NULL, 'bad_total_amount'),
            if(unit_price IS NULL OR abs(price) < 1000000, NULL, 'bad_unit_price'),
            if(customer_id < 0, 'negative_customer_id', NULL),
            if(country IS NULL, 'null_country', NULL),
            if(invoice_no IS NULL, 'null_invoice_no', NULL),
            if(quantity IS NULL, 'null_quantity', NULL),
            if(unit_price IS NULL, 'null_unit_price', NULL)
        ] END IF rule IS NOT NULL
    ] AS broken
FROM converted
