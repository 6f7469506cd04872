-- The clean lines with their ten hash keys.
WITH with_hubs AS (
    SELECT
        sha256(invoice_no || stock_code || invoice_date)[:32]::UUID::VARCHAR AS line,
        sha256(stock_code)[:32]::UUID::VARCHAR AS product,
        sha256(customer_id::VARCHAR)[:32]::UUID::VARCHAR AS customer,
        sha256(invoice_date::VARCHAR)[:32]::UUID::VARCHAR AS moment,
        sha256(country)[:32]::UUID::VARCHAR AS place,
        *
    FROM {{clean_lines}}
)
SELECT
    line AS hub_invoice_hash_key,
    product AS hub_product_hash_key,
    customer AS hub_customer_hash_key,
    moment AS hub_time_hash_key,
    place AS hub_country_hash_key,
    sha256(line || product)[:32]::UUID::VARCHAR AS link_invoice_product_hash_key,
    sha256(line || customer)[:32]::UUID::VARCHAR AS link_invoice_customer_hash_key,
    sha256(line || moment)[:32]::UUID::VARCHAR AS link_invoice_time_hash_key,
    sha256(line || place)[:32]::UUID::VARCHAR AS link_invoice_country_hash_key,
    sha256(customer || place)[:32]::UUID::VARCHAR AS link_customer_country_hash_key,
    * EXCLUDE (line, product, customer, moment, place)
FROM with_hubs
