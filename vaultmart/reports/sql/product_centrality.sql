WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT
        unnest([stock_code_a, stock_code_b]) AS stock_code,
        unnest([stock_code_b, stock_code_a]) AS target,
        pair_baskets AS weight
    FROM {{product_pairs}}
),
nodes AS MATERIALIZED (
    SELECT
        stock_code, count(*) AS neighbours, sum(weight)::BIGINT AS strength, count(*) OVER () AS n
    FROM arcs
    GROUP BY stock_code
),
scores (iteration, stock_code, score) AS (
    SELECT 0, stock_code, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, target, 0.15::DOUBLE / n + 0.85 * sum(score * weight / strength)
    FROM scores
    JOIN nodes USING (stock_code)
    JOIN arcs USING (stock_code)
    WHERE iteration < 20
    GROUP BY iteration, target, n
)
SELECT stock_code, neighbours, strength, score
FROM nodes
JOIN scores USING (stock_code)
WHERE iteration = 20
