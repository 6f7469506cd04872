WITH checks AS (
    SELECT DISTINCT ON (check_date) * FROM stored_data_quality ORDER BY written_at DESC
),
readings AS (
    SELECT
        check_date,
        unnest(['anomaly_unit_price_count', 'anomaly_quantity_count', 'missing_customer_id_ratio'])
            AS metric_name,
        unnest([anomaly_unit_price_count, anomaly_quantity_count, missing_customer_id_ratio])
            AS reading,
        unnest([0, 0, 0.25]) AS allowed
    FROM checks
),
judged AS (
    SELECT
        *,
        NOT isnan(reading) AND reading > allowed AS fires,
        min(if(fires, NULL, check_date)) OVER (PARTITION BY metric_name ORDER BY check_date DESC)
            AS resolved_on
    FROM readings
)
SELECT
    metric_name,
    min(check_date) AS first_date,
    max(check_date) AS last_date,
    count(*) AS check_count,
    max(reading) AS peak_value,
    resolved_on
FROM judged
WHERE fires
GROUP BY metric_name, resolved_on
