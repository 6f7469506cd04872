WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM {{basket_contents}}
)
SELECT
    a.stock_code AS stock_code_a,
    b.stock_code AS stock_code_b,
    count(*) AS pair_baskets,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) / a.baskets AS confidence,
    count(*) * (SELECT count(DISTINCT invoice_no) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents AS a
JOIN contents AS b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.baskets, b.baskets
HAVING count(*) >= 5
