WITH judged AS (
    SELECT *, len(broken) = 0 AS staged, delivered_at::DATE - invoice_time::DATE AS delay
    FROM {{judged_lines}}
),
row_counts AS (
    SELECT
        delivered_at,
        count(*) AS raw_rows,
        count(*) FILTER (dropped) AS dropped_rows,
        count(*) FILTER (NOT dropped AND NOT staged) AS rejected_rows,
        count(*) FILTER (staged) AS staged_rows,
        count(*) FILTER (staged AND delay > 1) AS late_rows,
        (max(delay) FILTER (staged))::INTEGER AS max_delay_days
    FROM judged
    GROUP BY delivered_at
),
sendings AS (
    SELECT
        delivered_at,
        delivered_at = min(delivered_at) OVER (PARTITION BY hub_invoice_hash_key) AS is_new
    FROM {{line_offers}}
)
SELECT
    row_counts.*,
    count(*) FILTER (is_new) AS new_keys,
    count(*) FILTER (NOT is_new) AS resent_keys
FROM row_counts
LEFT JOIN sendings USING (delivered_at)
GROUP BY ALL
