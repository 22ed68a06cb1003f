-- uses: resale_discounts
SELECT
    region,
    count(*) AS resale_count,
    avg(discount) AS discount,
    avg(discount_conservative) AS discount_conservative
FROM resale_discounts
WHERE discount > 0
GROUP BY region
