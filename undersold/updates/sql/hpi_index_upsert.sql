-- uses: fetched_index
SELECT f.*, CASE
    WHEN s.region IS NULL THEN 'inserted'
    WHEN f.hpi IS DISTINCT FROM s.hpi
        OR f.hpi_detached IS DISTINCT FROM s.hpi_detached
        OR f.hpi_semidetached IS DISTINCT FROM s.hpi_semidetached
        OR f.hpi_terraced IS DISTINCT FROM s.hpi_terraced
        OR f.hpi_flatmaisonette IS DISTINCT FROM s.hpi_flatmaisonette
        OR f.hpi_newbuild IS DISTINCT FROM s.hpi_newbuild THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM fetched_index f
LEFT JOIN hpi_monthly s ON s.region = f.region AND s.index_month = f.index_month
UNION ALL BY NAME
SELECT *, 'unchanged' AS action FROM hpi_monthly ANTI JOIN fetched_index USING (region, index_month)
