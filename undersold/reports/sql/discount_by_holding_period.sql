-- uses: resale_discounts
SELECT
    region,
    months_since_last_sale // 12 AS years_held,
    count(*) AS resale_count,
    avg(discount) AS mean_discount,
    count(*) FILTER (discount > 0) AS positive_count,
    avg(discount) FILTER (discount > 0) AS positive_discount,
    avg(hpi_ratio) AS mean_hpi_ratio
FROM resale_discounts
WHERE discount IS NOT NULL
GROUP BY ALL
