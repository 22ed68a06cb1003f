-- The exact figures that the sketches of distinct homes estimate.
-- uses: located_sales
WITH sold AS (
    SELECT
        region,
        full_address,
        year(transfer_date)::INT AS sale_year,
        min(year(transfer_date)) OVER (PARTITION BY region, full_address) AS first_year
    FROM located_sales
    WHERE full_address IS NOT NULL AND transfer_date IS NOT NULL
)
SELECT
    region,
    sale_year,
    count(*) AS sale_count,
    count(DISTINCT full_address) AS address_count,
    (sum(count(DISTINCT full_address) FILTER (sale_year = first_year))
        OVER (PARTITION BY region ORDER BY sale_year))::BIGINT AS cumulative_address_count
FROM sold
GROUP BY region, sale_year
