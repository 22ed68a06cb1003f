-- uses: indexed_sales, regional_discount_summary
WITH sales AS (
    SELECT
        full_address, transaction_id, price, region, property_type,
        transfer_date AS sold, hpi AS old_level,
        DATE '2019-12-01' AS transfer_date, false AS new_build
    FROM indexed_sales s
    WHERE ppd_category = 'a' AND full_address IS NOT NULL AND price > 10000
        AND s.transfer_date <= DATE '2019-12-31'
    QUALIFY place = max(place) OVER (PARTITION BY full_address)
)
SELECT
    full_address, transaction_id, sold AS transfer_date, price, region,
    CASE WHEN hpi > 0 AND old_level > 0 THEN price * (hpi / old_level) END AS market_value,
    market_value * (1 - discount) AS forced_value
FROM ({{level_lookup}})
LEFT JOIN regional_discount_summary USING (region)
