WITH chosen AS (
    SELECT stock_code, delivered_at, description
    FROM {{clean_lines}}
    WHERE description IS NOT NULL
    GROUP BY stock_code, delivered_at, description
    QUALIFY row_number() OVER (
        PARTITION BY stock_code, delivered_at ORDER BY count(*) DESC, description
    ) = 1
),
changes AS (
    FROM chosen
    QUALIFY description IS DISTINCT FROM
        lag(description) OVER (PARTITION BY stock_code ORDER BY delivered_at)
)
SELECT
    sha256(stock_code)[:32]::UUID::VARCHAR AS hub_product_hash_key,
    stock_code,
    (row_number() OVER by_time)::INTEGER AS version_no,
    description,
    sha256(description)[:32]::UUID::VARCHAR AS hash_diff,
    delivered_at AS effective_from,
    lead(delivered_at) OVER by_time AS effective_to
FROM changes
WINDOW by_time AS (PARTITION BY stock_code ORDER BY delivered_at)
