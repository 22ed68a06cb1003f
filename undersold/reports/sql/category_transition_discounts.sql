-- uses: repeat_sale_pairs
WITH transitions AS (
    SELECT
        region, ppd_category_lag, ppd_category,
        count(*) AS pair_count,
        median(discount) AS median_discount,
        count(*) FILTER (discount > 0) / count(*) AS positive_share,
        avg(discount) FILTER (discount > 0) AS positive_discount
    FROM repeat_sale_pairs
    WHERE discount IS NOT NULL AND months_since_last_sale > 12
        AND transfer_date >= DATE '2013-10-01'
        AND ppd_category IN ('a', 'b') AND ppd_category_lag IN ('a', 'b')
    GROUP BY ALL
)
SELECT t.*, t.positive_discount - control.positive_discount AS excess_discount
FROM transitions t
LEFT JOIN transitions control
    ON control.region = t.region AND control.ppd_category = 'a' AND control.ppd_category_lag = 'a'
