SELECT
    * EXCLUDE (invoice_time, price, total, dropped, broken),
    if(dropped, 'dropped', 'rejected') AS outcome,
    array_to_string(broken, ',') AS reasons
FROM {{judged_lines}}
WHERE len(broken) > 0
