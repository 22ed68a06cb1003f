-- uses: judged_lines
WITH lines AS (
    SELECT *, CASE WHEN reason IS NULL THEN split_part(fields[3], ' ', 1)::DATE END AS day
    FROM judged_lines
)
SELECT
    file_name,
    count(*) - count(reason) AS loaded_count,
    count(reason) AS rejected_count,
    count(*) FILTER (reason IS NULL AND lower(fields[15]) = 'b') AS b_count,
    min(day) AS first_date,
    max(day) AS last_date
FROM lines
GROUP BY file_name
