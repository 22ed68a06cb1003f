WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM price_paid)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(name) AS row_count,
    count(name) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INT AS max_length
FROM (DESCRIBE price_paid)
LEFT JOIN cells ON name = column_name
GROUP BY column_name
