SELECT * EXCLUDE (source_table) FROM {{fact_rows}} WHERE source_table = 'anomaly_customer_invoices'
