-- uses: linked_sales
WITH sales AS (
    SELECT s.*, coalesce(lower(a.country), 'unknown') AS region
    FROM linked_sales s
    LEFT JOIN postcode_areas a ON lower(a.postcode_area) = regexp_extract(s.postcode, '^[a-z]*')
), candidates AS (
    SELECT *, 10000 AS price_floor, 12 AS min_months FROM ({{level_lookup}})
)
SELECT
    region,
    count(*) AS resale_count,
    avg(discount) AS discount,
    avg((0.95 * expected_price - price) / (0.95 * expected_price)) AS discount_conservative
FROM ({{leg_pricing}})
WHERE index_source_id = transaction_id_lag AND discount > 0
GROUP BY region
