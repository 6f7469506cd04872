WITH this_run AS {{sales_summary}},
stored AS (SELECT DISTINCT ON (sales_date) * FROM stored_sales_summary ORDER BY written_at DESC)
SELECT
    *,
    TIMESTAMP '2024-01-01' AS written_at,
    if(sales_date IN (SELECT sales_date FROM stored), 'replaced', 'inserted') AS action
FROM this_run
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN this_run USING (sales_date)
