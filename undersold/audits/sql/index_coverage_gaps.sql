-- uses: indexed_sales
WITH candidates AS (SELECT *, 10000 AS price_floor, 12 AS min_months FROM indexed_sales)
SELECT
    region,
    date_trunc('month', transfer_date)::DATE AS sale_month,
    series,
    CASE
        WHEN known.region IS NULL THEN 'no_region'
        WHEN index_month IS NULL THEN 'no_month'
        WHEN hpi IS NULL THEN 'null_level'
        ELSE 'zero_level'
    END AS reason,
    count(*) FILTER (ppd_category = 'a') AS a_legs,
    count(*) FILTER (ppd_category = 'b') AS b_legs
FROM ({{leg_filter}})
LEFT JOIN (SELECT DISTINCT region FROM hpi_monthly) known USING (region)
WHERE transfer_date IS NOT NULL AND (hpi IS NULL OR hpi = 0)
GROUP BY ALL
