-- Each release gets its own copy of the register, told apart by a date before the address.
-- uses: sale_versions
WITH price_paid AS (
    SELECT v.* REPLACE (release_date::VARCHAR || paon AS paon)
    FROM sale_versions v
    JOIN (SELECT DISTINCT release_date FROM price_paid_updates)
        ON release_date >= coalesce(valid_from, '-infinity')
        AND release_date < coalesce(valid_to, 'infinity')
)
SELECT
    full_address[:10]::DATE AS release_date,
    region,
    count(*) AS resale_count,
    avg(discount) AS discount,
    avg(discount_conservative) AS discount_conservative
FROM ({{resale_discounts}})
WHERE discount > 0
GROUP BY ALL
