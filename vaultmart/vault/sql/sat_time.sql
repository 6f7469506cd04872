SELECT DISTINCT
    hub_time_hash_key,
    invoice_date::DATE AS date,
    year(invoice_date)::INTEGER AS year,
    month(invoice_date)::INTEGER AS month,
    isodow(invoice_date)::INTEGER AS day_of_week,
    load_datetime AS effective_from,
    load_datetime,
    record_source
FROM {{psa_build}}
