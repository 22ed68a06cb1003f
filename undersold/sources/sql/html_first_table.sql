-- uses: first_table_rows
WITH headers AS (
    SELECT page_id, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS header
    FROM first_table_rows
    WHERE row_no = 0
)
SELECT page_id, row_no, column_no, header, cells[column_no] AS value
FROM first_table_rows
JOIN headers USING (page_id)
WHERE row_no > 0
