-- uses: priced_resales, hpi_index_build
WITH hpi_monthly AS (
    FROM hpi_index_build
), sales AS (
    SELECT *, replace(district, ' ', '-') AS region FROM linked_sales
), local AS (
    {{level_lookup}}
), ratios AS (
    SELECT
        r.*,
        later.region AS local_region,
        CASE WHEN later.hpi > 0 AND earlier.hpi > 0 THEN later.hpi / earlier.hpi END AS ratio,
        coalesce(r.price_lag * ratio, r.expected_price) AS expected
    FROM priced_resales r
    JOIN local later ON later.full_address = r.full_address AND later.place = r.place
    JOIN local earlier ON earlier.full_address = r.full_address AND earlier.place = r.place - 1
    WHERE r.discount IS NOT NULL
)
SELECT
    transaction_id,
    local_region,
    CASE WHEN ratio IS NULL THEN 'nation' ELSE 'district' END AS basis,
    expected AS expected_price,
    (expected - price) / expected AS discount,
    ratios.discount AS national_discount
FROM ratios
