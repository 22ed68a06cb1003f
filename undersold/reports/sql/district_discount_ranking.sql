-- uses: resale_discounts
SELECT
    region,
    district,
    count(*) AS resale_count,
    avg(r.discount) AS discount,
    stddev_samp(r.discount) / sqrt(count(*)) AS standard_error,
    sum(sum(r.discount)) OVER nation / sum(count(*)) OVER nation AS region_discount,
    (rank() OVER (nation ORDER BY round(avg(r.discount), 9) DESC))::INT AS district_rank
FROM resale_discounts r
WHERE r.discount > 0
GROUP BY region, district
WINDOW nation AS (PARTITION BY region)
