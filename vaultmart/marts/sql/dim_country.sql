SELECT DISTINCT hub_country_hash_key AS country_key, country AS country_name FROM {{psa_build}}
