WITH moments AS (
    SELECT customer_id, invoice_date, min(country) AS country
    FROM {{clean_lines}}
    WHERE customer_id <> 0
    GROUP BY customer_id, invoice_date
),
marked AS (
    SELECT
        *,
        country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY invoice_date)
            AS starts
    FROM moments
),
numbered AS (
    SELECT
        *,
        (count_if(starts) OVER (PARTITION BY customer_id ORDER BY invoice_date))::INTEGER
            AS period_no
    FROM marked
)
SELECT
    customer_id,
    period_no,
    country,
    min(invoice_date) AS valid_from,
    lead(min(invoice_date)) OVER (PARTITION BY customer_id ORDER BY period_no) AS valid_to,
    count(*) AS time_count
FROM numbered
GROUP BY customer_id, period_no, country
