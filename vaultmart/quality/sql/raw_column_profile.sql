WITH names AS (
    SELECT [
        'invoice_no', 'stock_code', 'description', 'quantity',
        'invoice_date', 'unit_price', 'customer_id', 'country'
    ] AS column_names
),
cells AS (
    SELECT
        unnest(column_names) AS column_name,
        unnest([
            invoice_no, stock_code, description, quantity::VARCHAR,
            invoice_date,
            CASE
                WHEN isnan(unit_price) THEN 'nan'
                WHEN unit_price = 0 THEN '0'
                ELSE unit_price::VARCHAR
            END,
            customer_id::VARCHAR, country
        ]) AS cell
    FROM raw_lines, names
),
counted AS (SELECT column_name, cell, count(*) AS n FROM cells GROUP BY column_name, cell),
profiled AS (
    SELECT column_name, column_name NOT IN ('quantity', 'unit_price', 'customer_id') AS is_text
    FROM (SELECT unnest(column_names) AS column_name FROM names)
)
SELECT
    column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
    if(is_text, coalesce(sum(n) FILTER (cell = ''), 0), NULL)::BIGINT AS empty_count,
    if(is_text, coalesce(sum(n) FILTER (cell <> trim(cell, ' ')), 0), NULL)::BIGINT AS padded_count,
    if(is_text, coalesce(max(length(cell)), 0), NULL)::INTEGER AS max_length
FROM profiled
LEFT JOIN counted USING (column_name)
GROUP BY column_name, is_text
