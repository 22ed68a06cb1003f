-- uses: distinct_dated_sales
WITH chained AS (
    SELECT *, count(*) FILTER (months_since_last_sale > 12) OVER (
        PARTITION BY full_address ORDER BY place
    ) AS chain
    FROM distinct_dated_sales
)
SELECT
    first(transaction_id ORDER BY place) AS first_id,
    full_address,
    min(transfer_date) AS first_date,
    first(price ORDER BY place) AS first_price,
    last(transaction_id ORDER BY place) AS last_id,
    max(transfer_date) AS last_date,
    last(price ORDER BY place) AS last_price,
    count(*) AS sale_count,
    count(*) FILTER (ppd_category = 'b') AS b_count
FROM chained
GROUP BY full_address, chain
HAVING count(*) >= 2
