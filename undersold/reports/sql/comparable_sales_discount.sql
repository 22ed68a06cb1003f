-- uses: sales_clean
WITH usable AS (
    SELECT DISTINCT *
    FROM sales_clean
    WHERE transfer_date IS NOT NULL AND price > 10000
        AND town_city <> '' AND property_type <> 'other'
)
SELECT
    s.transaction_id,
    s.price,
    count(c.price) AS comparable_count,
    median(c.price) AS comparable_price,
    (comparable_price - s.price) / comparable_price AS discount
FROM usable s
LEFT JOIN usable c
    ON c.ppd_category = 'a'
    AND lower(c.town_city) = lower(s.town_city)
    AND c.property_type = s.property_type
    AND date_diff('month', c.transfer_date, s.transfer_date) BETWEEN 1 AND 12
WHERE s.ppd_category = 'b' AND s.transfer_date >= DATE '2013-10-01'
GROUP BY s.transaction_id, s.price
