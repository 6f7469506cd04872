SELECT
    * EXCLUDE (delivered_at),
    TIMESTAMP '2024-01-01' AS load_datetime,
    'retail_file' AS record_source
FROM {{keyed_lines}}
