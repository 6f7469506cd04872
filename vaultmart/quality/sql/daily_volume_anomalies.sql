WITH summary AS {{sales_summary}}
SELECT
    today.sales_date,
    today.volume,
    count(earlier.volume)::INTEGER AS baseline_days,
    if(baseline_days >= 4, avg(earlier.volume), NULL) AS baseline_mean,
    if(baseline_days >= 4, stddev_samp(earlier.volume), NULL) AS baseline_stddev,
    CASE
        WHEN baseline_days < 4 THEN 'unknown'
        WHEN today.volume > baseline_mean + 3 * baseline_stddev THEN 'high'
        WHEN today.volume < baseline_mean - 3 * baseline_stddev THEN 'low'
        ELSE 'normal'
    END AS status
FROM summary AS today
LEFT JOIN summary AS earlier
    ON today.sales_date - earlier.sales_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY today.sales_date, today.volume
