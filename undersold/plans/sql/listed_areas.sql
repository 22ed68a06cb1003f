-- uses: html_first_table
WITH cells AS (
    SELECT page_id, row_no, replace(lower(header), ' ', '_') AS name, lower(value) AS value
    FROM html_first_table
    QUALIFY column_no = min(column_no) OVER (PARTITION BY page_id, name)
)
SELECT area.page_id, area.row_no, area.value AS postcode_area, country.value AS country
FROM cells area
JOIN cells country USING (page_id, row_no)
WHERE area.name = 'postcode_area' AND country.name = 'country' AND area.value IS NOT NULL
