WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: CASE
            WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
            ELSE nullif(field, '')
        END
    ) AS fields
    FROM price_paid_csv
)
SELECT *, CASE
    WHEN line_text = '' THEN 'blank'
    WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'quoting'
    WHEN len(fields) <> 16 THEN 'field_count'
    WHEN fields[2] <> '' AND NOT (
        regexp_full_match(fields[2], '[+-]?\d+') AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL
    ) THEN 'price'
    WHEN fields[3] IS NOT NULL AND NOT (
        regexp_full_match(split_part(fields[3], ' ', 1), '\d{4}-\d\d-\d\d')
        AND TRY_CAST(split_part(fields[3], ' ', 1) AS DATE) IS NOT NULL
    ) THEN 'date'
END AS reason
FROM split
