-- uses: hpi_index_upsert
WITH hpi_monthly AS (FROM hpi_index_upsert)
FROM ({{counted_discount_summary}})
