-- uses: sales_clean
WITH months AS (
    SELECT
        district,
        date_trunc('month', transfer_date)::DATE AS sale_month,
        count(*) AS sale_count,
        count(*) FILTER (ppd_category = 'b') / count(*) AS b_share,
        median(price) FILTER (ppd_category = 'a' AND price > 10000) AS median_price
    FROM (SELECT DISTINCT * FROM sales_clean)
    WHERE district IS NOT NULL AND transfer_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.median_price / earlier.median_price - 1 AS yearly_growth
FROM months m
LEFT JOIN months earlier
    ON earlier.district = m.district AND earlier.sale_month = m.sale_month - INTERVAL 12 MONTH
