SELECT
    replace(judged.invoice_no, 'C', '') AS invoice_no,
    stock_code,
    description,
    quantity,
    invoice_time AS invoice_date,
    TRY_CAST(price AS DECIMAL(10, 4)) AS unit_price,
    TRY_CAST(total AS DECIMAL(10, 4)) AS total_amount,
    coalesce(judged.customer_id, 0) AS customer_id,
    country,
    if(starts_with(judged.invoice_no, 'C') OR quantity < 0, 'Return', 'Normal') AS return_status,
    delivered_at
FROM {{judged_lines}} AS judged
WHERE len(broken) = 0
