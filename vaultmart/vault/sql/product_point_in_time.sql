WITH lines AS {{clean_lines}},
months AS (
    SELECT
        unnest(
            generate_series(
                date_trunc('month', min(delivered_at)), max(delivered_at), INTERVAL 1 MONTH
            )
        ) AS snapshot
    FROM lines
),
known AS (
    SELECT
        snapshot,
        stock_code,
        first(unit_price ORDER BY invoice_date DESC, unit_price DESC)
            FILTER (return_status = 'Normal' AND unit_price > 0) AS last_unit_price
    FROM months
    JOIN lines ON delivered_at <= snapshot
    GROUP BY snapshot, stock_code
)
SELECT snapshot::DATE AS snapshot_date, known.stock_code, version_no, description, last_unit_price
FROM known
ASOF LEFT JOIN {{sat_product_history}} AS versions
    ON known.stock_code = versions.stock_code AND snapshot >= effective_from
