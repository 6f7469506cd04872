WITH checked AS (SELECT broken FROM {{judged_lines}} WHERE NOT dropped),
rules AS (
    SELECT unnest([
        'null_invoice_no', 'null_quantity', 'null_unit_price', 'null_country',
        'negative_customer_id', 'bad_invoice_date', 'bad_unit_price', 'bad_total_amount'
    ]) AS rule_name
)
SELECT
    rule_name,
    (SELECT count(*) FROM checked) AS checked_rows,
    (SELECT count(*) FROM checked WHERE list_contains(broken, rule_name)) AS violations,
    NOT EXISTS (FROM checked WHERE list_contains(broken, rule_name)) AS passed
FROM rules
