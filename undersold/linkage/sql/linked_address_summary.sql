-- uses: sales_clean, address_clusters, resale_discounts
WITH clustered AS (
    SELECT s.* REPLACE (cluster_address AS full_address)
    FROM sales_clean s
    LEFT JOIN address_clusters c ON c.full_address = s.full_address
), sales AS (
    SELECT s.*, coalesce(lower(a.country), 'unknown') AS region
    FROM (WITH cleaned AS (FROM clustered) FROM ({{history_links}})) s
    LEFT JOIN postcode_areas a ON lower(a.postcode_area) = left(s.postcode, 2)
), candidates AS (
    SELECT *, 10000 AS price_floor, 12 AS min_months FROM ({{level_lookup}})
)
SELECT
    region,
    count(*) AS resale_count,
    count(*) FILTER (transaction_id NOT IN (SELECT transaction_id FROM resale_discounts))
        AS recovered_count,
    avg(discount) AS discount,
    avg(discount_conservative) AS discount_conservative
FROM ({{leg_pricing}})
WHERE discount > 0
GROUP BY region
