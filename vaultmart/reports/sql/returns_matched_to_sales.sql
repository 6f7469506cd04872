SELECT
    returned.sale_id AS return_id,
    returned.customer_id,
    returned.stock_code,
    abs(returned.quantity::BIGINT) AS returned_units,
    sold.sale_id AS matched_sale_id,
    sold.quantity AS sold_units,
    (returned.sales_date - sold.sales_date)::INTEGER AS days_since_sale,
    returned_units > sold_units AS exceeds_sale
FROM {{return_lines}} AS returned
LEFT JOIN {{sale_lines}} AS sold
    ON sold.customer_id = returned.customer_id
    AND sold.stock_code = returned.stock_code
    AND sold.invoice_time <= returned.invoice_time
QUALIFY row_number() OVER (
    PARTITION BY returned.sale_id, returned.customer_id, returned.stock_code
    ORDER BY sold.invoice_time DESC, sold.sale_id
) = 1
