-- uses: sales_clean
SELECT
    district,
    count(*) FILTER (ppd_category = 'b') / count(*) AS b_share,
    count(*) FILTER (property_type = 'flat/maisonette') / count(*) AS flat_share,
    avg(ln(price)) AS mean_log_price
FROM (SELECT DISTINCT * FROM sales_clean)
WHERE district IS NOT NULL AND price > 10000 AND transfer_date >= DATE '2013-10-01'
GROUP BY district
