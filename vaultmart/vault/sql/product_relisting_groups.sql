WITH RECURSIVE lines AS {{clean_lines}},
names AS (
    SELECT DISTINCT
        stock_code,
        translate(
            trim(description, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS name
    FROM lines
    WHERE return_status = 'Normal' AND unit_price > 0 AND name <> ''
),
reachable (stock_code, other) AS (
    SELECT DISTINCT stock_code, stock_code FROM lines
    UNION
    SELECT reachable.stock_code, far.stock_code
    FROM reachable
    JOIN names AS near ON near.stock_code = other
    JOIN names AS far ON far.name = near.name
)
SELECT stock_code, min(other) AS group_code, count(*) AS group_size
FROM reachable
GROUP BY stock_code
