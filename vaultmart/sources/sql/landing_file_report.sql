WITH records AS (
    SELECT file_name, count(*) FILTER (line_no <> 1 AND line_text <> '') AS record_count
    FROM landing_lines
    GROUP BY file_name
),
landed AS (SELECT file_name, count(*) AS landed FROM {{landed_records}} GROUP BY file_name)
SELECT
    file_name,
    accepted,
    missing_columns,
    record_count,
    coalesce(landed, 0) AS landed_count,
    if(accepted, record_count - landed_count, 0) AS malformed_count
FROM {{csv_headers}}
JOIN records USING (file_name)
LEFT JOIN landed USING (file_name)
