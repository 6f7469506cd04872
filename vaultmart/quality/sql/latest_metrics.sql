WITH last_check AS (FROM stored_data_quality ORDER BY check_date DESC, written_at DESC LIMIT 1),
last_day AS (FROM stored_sales_summary ORDER BY sales_date DESC, written_at DESC LIMIT 1)
SELECT
    unnest(['anomaly_unit_price_count', 'anomaly_quantity_count', 'missing_customer_id_ratio'])
        AS metric_name,
    unnest(first([anomaly_unit_price_count, anomaly_quantity_count, missing_customer_id_ratio]))
        AS metric_value,
    first(check_date) AS as_of
FROM last_check
UNION ALL
SELECT
    unnest([
        'latest_min_total_amount', 'latest_max_total_amount', 'latest_median_total_amount',
        'latest_avg_total_amount', 'latest_sales_volume'
    ]),
    unnest(first([
        min_total_amount, max_total_amount, median_total_amount, avg_total_amount, volume
    ])),
    first(sales_date)
FROM last_day
