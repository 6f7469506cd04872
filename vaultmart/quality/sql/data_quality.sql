SELECT
    DATE '2024-01-01' AS check_date,
    sum(unknown_rows) / nullif(sum(known_rows), 0) AS missing_customer_id_ratio,
    coalesce(sum(anomaly_unit_price_count), 0)::BIGINT AS anomaly_unit_price_count,
    coalesce(sum(anomaly_quantity_count), 0)::BIGINT AS anomaly_quantity_count
FROM {{data_quality_by_day}}
