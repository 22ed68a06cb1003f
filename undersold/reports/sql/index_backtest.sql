-- uses: repeat_sale_pairs
SELECT
    region,
    months_since_last_sale // 12 AS years_held,
    count(*) AS pair_count,
    avg(miss) AS bias,
    sqrt(avg(miss * miss)) AS rmse,
    median(abs(miss)) AS median_abs_error,
    count(*) FILTER (abs(miss) <= 0.1) / count(*) AS close_share
FROM (SELECT *, log_return - ln(hpi_ratio) AS miss FROM repeat_sale_pairs)
WHERE ppd_category = 'a' AND ppd_category_lag = 'a' AND hpi_ratio IS NOT NULL
GROUP BY ALL
