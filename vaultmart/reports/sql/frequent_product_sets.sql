WITH RECURSIVE contents AS {{basket_contents}},
totals AS (SELECT count(DISTINCT invoice_no) AS all_baskets FROM contents),
occurrences (invoice_no, stock_codes) AS (
    SELECT invoice_no, [stock_code] FROM contents
    UNION ALL
    SELECT invoice_no, list_append(stock_codes, stock_code)
    FROM occurrences JOIN contents USING (invoice_no), totals
    WHERE len(stock_codes) < 4 AND stock_code > stock_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY stock_codes, stock_code) >= greatest(10, all_baskets / 1000)
)
SELECT
    stock_codes,
    len(stock_codes)::INTEGER AS set_size,
    count(*) AS basket_count,
    count(*) / all_baskets AS support
FROM occurrences, totals
WHERE len(stock_codes) > 1
GROUP BY stock_codes, all_baskets
