-- Each file with the verdict on its header and the positions of the eight required columns.
WITH required (place, spellings) AS (
    VALUES
        (1, ['Invoice', 'InvoiceNo']),
        (2, ['StockCode']),
        (3, ['Description']),
        (4, ['Quantity']),
        (5, ['InvoiceDate']),
        (6, ['Price', 'UnitPrice']),
        (7, ['Customer ID', 'CustomerID']),
        (8, ['Country'])
),
files AS (
    SELECT file_name, coalesce(any_value(fields) FILTER (line_no = 1), []) AS names
    FROM {{csv_fields}}
    GROUP BY file_name
),
searched AS (
    SELECT
        *,
        [i FOR i IN range(1, len(names) + 1) IF list_contains(spellings, names[i])] AS found
    FROM files, required
)
SELECT
    file_name,
    bool_and(len(found) = 1) AS accepted,
    coalesce(string_agg(spellings[1], ',' ORDER BY place) FILTER (len(found) = 0), '')
        AS missing_columns,
    any_value(len(names)) AS field_count,
    list(found[1] ORDER BY place) AS places
FROM searched
GROUP BY file_name
