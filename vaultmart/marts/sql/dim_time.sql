SELECT hub_time_hash_key AS time_key, date, year, month, day_of_week FROM {{sat_time}}
