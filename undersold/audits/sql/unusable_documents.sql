-- uses: json_records_flatten, usable_index_records, first_table_rows
WITH texts AS (
    SELECT payload_id, position, list(field) AS fields
    FROM json_records_flatten
    WHERE kind = 'string'
    GROUP BY ALL
), headers AS (
    SELECT page_id, list_transform(cells, lambda cell: replace(lower(cell), ' ', '_')) AS names
    FROM first_table_rows
    WHERE row_no = 0
)
SELECT 'index' AS source, payload_id AS document_id, NULL::INT AS position, CASE
    WHEN payload IS NULL THEN 'null_payload'
    WHEN NOT json_valid(payload) THEN 'invalid_json'
    ELSE 'no_record_list'
END AS problem
FROM hpi_payloads
ANTI JOIN json_records_extract USING (payload_id)
WHERE payload IS NULL OR NOT regexp_full_match(payload, '\s*\[\s*\]\s*')
UNION ALL
SELECT 'index', payload_id, position, CASE
    WHEN list_contains(fields, 'ukhpi:refRegion_@id') IS NOT TRUE THEN 'no_region'
    WHEN NOT list_contains(fields, 'ukhpi:refMonth_@value') THEN 'no_month'
    ELSE 'bad_month'
END
FROM json_records_extract
LEFT JOIN texts USING (payload_id, position)
ANTI JOIN usable_index_records USING (payload_id, position)
UNION ALL
SELECT 'lookup', page_id, NULL, CASE
    WHEN html IS NULL THEN 'null_page'
    WHEN names IS NULL THEN 'no_table'
    ELSE 'missing_headers'
END
FROM postcode_pages
LEFT JOIN headers USING (page_id)
WHERE list_has_all(names, ['postcode_area', 'country']) IS NOT TRUE
