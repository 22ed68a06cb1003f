-- uses: resale_discounts
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY region ORDER BY expected_price, transaction_id) AS number,
        count(*) OVER (PARTITION BY region) AS n
    FROM resale_discounts
    WHERE discount > 0
)
SELECT
    region,
    (10 * (number - 1) // n + 1)::INT AS decile,
    count(*) AS resale_count,
    min(expected_price) AS min_value,
    max(expected_price) AS max_value,
    avg(discount) AS discount,
    sum(discount * expected_price) / sum(expected_price) AS weighted_discount
FROM numbered
GROUP BY ALL
