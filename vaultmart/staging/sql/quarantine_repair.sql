WITH headers AS (
    SELECT
        invoice_no,
        if(count(DISTINCT invoice_date) = 1, any_value(invoice_date), NULL) AS its_time,
        if(count(DISTINCT country) = 1, any_value(country), NULL) AS its_country
    FROM {{judged_lines}}
    WHERE len(broken) = 0
    GROUP BY invoice_no
),
failed AS (
    SELECT
        * EXCLUDE (invoice_time, price, total, dropped, broken),
        array_to_string(broken, ',') AS reasons,
        trim(invoice_date, ' ')
            .regexp_replace('T(\d\d:\d\d:\d\d)$', ' \1')
            .regexp_replace('^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)$', '\3-\2-\1 \4') AS own_time,
        if(regexp_matches(own_time, ' \d\d:\d\d$'), own_time || ':00', own_time) AS whole_time,
        TRY_CAST(whole_time AS TIMESTAMP) AS parsed
    FROM {{judged_lines}}
    WHERE len(broken) > 0
),
mended AS (
    SELECT failed.* EXCLUDE (own_time, whole_time, parsed) REPLACE (
        CASE
            WHEN starts_with(its_time, own_time) THEN its_time
            WHEN parsed::VARCHAR = whole_time AND length(whole_time) = 19
                AND year(parsed) BETWEEN 1900 AND 2299 THEN whole_time
            ELSE its_time
        END AS invoice_date,
        coalesce(country, its_country) AS country
    )
    FROM failed
    LEFT JOIN headers USING (invoice_no)
)
SELECT * EXCLUDE (invoice_time, price, total, dropped, broken)
FROM (WITH raw_lines AS (FROM mended) FROM {{judged_lines}})
WHERE len(broken) = 0
