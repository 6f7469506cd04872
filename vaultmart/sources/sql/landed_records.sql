-- The well-formed records of accepted files.
WITH texts AS (
    SELECT file_name, [fields[place] FOR place IN places] AS f
    FROM {{csv_fields}}
    JOIN {{csv_headers}} USING (file_name)
    WHERE accepted AND line_no <> 1 AND line_text <> '' AND len(fields) = field_count
),
typed AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(f[4], '^([+-]?\d+)(\.0)?$', 1) AS INTEGER) AS quantity,
        TRY_CAST(regexp_extract(f[6], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
            AS unit_price,
        TRY_CAST(regexp_extract(f[7], '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS customer_id
    FROM texts
)
SELECT
    f[1] AS invoice_no,
    f[2] AS stock_code,
    f[3] AS description,
    quantity,
    f[5] AS invoice_date,
    unit_price,
    customer_id,
    f[8] AS country,
    quantity * unit_price AS total_amount,
    file_name
FROM typed
WHERE (f[4] IS NULL OR quantity IS NOT NULL)
    AND (f[6] IS NULL OR isfinite(unit_price))
    AND (f[7] IS NULL OR customer_id IS NOT NULL)
