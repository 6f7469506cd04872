SELECT DISTINCT hub_product_hash_key AS product_key, stock_code, satellite.description
FROM {{psa_build}}
JOIN {{sat_product}} AS satellite USING (hub_product_hash_key)
