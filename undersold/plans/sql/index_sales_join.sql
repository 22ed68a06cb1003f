-- uses: indexed_sales
SELECT
    i.region, i.index_month, s.transaction_id, s.price,
    coalesce(s.series, 'hpi') AS series,
    CASE WHEN s.series IS NULL THEN i.hpi ELSE s.hpi END AS hpi
FROM hpi_monthly i
LEFT JOIN indexed_sales s ON s.region = i.region AND s.index_month = i.index_month
