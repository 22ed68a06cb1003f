-- uses: indexed_sales
WITH candidates AS (
    SELECT *, unnest([6, 12, 24]) AS min_months
    FROM (SELECT *, unnest([1000, 10000, 50000])::BIGINT AS price_floor FROM indexed_sales)
)
SELECT price_floor, min_months, region, count(*) AS resale_count, avg(discount) AS discount
FROM ({{leg_pricing}})
WHERE discount > 0
GROUP BY ALL
