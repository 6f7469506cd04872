WITH arrivals AS (
    SELECT
        invoice_date,
        min(delivered_at)::DATE - invoice_date::DATE AS delay,
        max(max(delivered_at)) OVER ()::DATE - last_day(invoice_date) AS waited
    FROM {{keyed_lines}}
    GROUP BY hub_invoice_hash_key, invoice_date
)
SELECT
    strftime(invoice_date, '%Y-%m') AS invoice_month,
    wait_days,
    min(waited) >= wait_days AS settled,
    count(*) AS line_count,
    if(settled, count(*) FILTER (delay <= wait_days), NULL) AS known_lines,
    known_lines / line_count AS known_share
FROM (SELECT *, unnest([1, 2, 7, 14, 30, 90]) AS wait_days FROM arrivals)
GROUP BY invoice_month, wait_days
