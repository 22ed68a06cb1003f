-- uses: resale_discounts
SELECT
    region,
    property_type,
    count(*) AS resale_count,
    avg(discount) AS mean_discount,
    stddev_samp(discount) AS sd_discount,
    quantile_cont(discount, 0.05) AS p05,
    quantile_cont(discount, 0.25) AS p25,
    quantile_cont(discount, 0.50) AS p50,
    quantile_cont(discount, 0.75) AS p75,
    quantile_cont(discount, 0.95) AS p95,
    quantile_cont(discount, 0.99) AS p99
FROM resale_discounts
WHERE discount > 0
GROUP BY ALL
