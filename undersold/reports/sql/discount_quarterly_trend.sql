-- uses: resale_discounts
WITH resales AS (
    SELECT region, date_trunc('quarter', transfer_date)::DATE AS sold, discount
    FROM resale_discounts
    WHERE discount > 0
), quarters AS (
    SELECT
        region,
        unnest(generate_series(min(sold), max(sold), INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM resales
    GROUP BY region
)
SELECT
    q.region,
    quarter_start,
    count(*) FILTER (sold = quarter_start) AS resale_count,
    avg(r.discount) FILTER (sold = quarter_start) AS discount,
    count(sold) AS rolling_count,
    avg(r.discount) AS rolling_discount
FROM quarters q
LEFT JOIN resales r
    ON r.region = q.region AND sold BETWEEN quarter_start - INTERVAL 9 MONTH AND quarter_start
GROUP BY ALL
