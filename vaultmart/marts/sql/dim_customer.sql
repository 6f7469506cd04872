SELECT DISTINCT
    hub_customer_hash_key AS customer_key, customer_id, hub_country_hash_key AS country_key
FROM {{psa_build}}
WHERE customer_id <> 0
