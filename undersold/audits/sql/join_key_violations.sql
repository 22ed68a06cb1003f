-- uses: usable_index_records, listed_areas
SELECT source, document_id, join_key, count(*) AS occurrences
FROM (
    SELECT 'lookup' AS source, page_id AS document_id, postcode_area AS join_key FROM listed_areas
    UNION ALL
    SELECT 'index', payload_id, region || '/' || strftime(index_month, '%Y-%m')
    FROM usable_index_records
)
GROUP BY ALL
HAVING count(*) > 1
