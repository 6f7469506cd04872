-- The sales that a run on 2023-12-01 saw.
WITH raw_lines AS (SELECT * FROM main.raw_lines WHERE delivered_at < TIMESTAMP '2023-12-01')
SELECT * FROM {{sale_lines}}
