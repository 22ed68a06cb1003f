-- The priced resales of a table named candidates, separately for each pair of thresholds.
WITH legs AS (
    SELECT
        *,
        lag(hpi) OVER remaining AS hpi_lag,
        lag(transaction_id) OVER remaining AS index_source_id,
        lag(transfer_date) OVER remaining AS index_source_date
    FROM ({{leg_filter}})
    WHERE index_month IS NOT NULL
    WINDOW remaining AS (PARTITION BY price_floor, min_months, full_address ORDER BY place)
)
SELECT
    *,
    hpi / hpi_lag AS hpi_ratio,
    price_lag * hpi_ratio AS expected_price,
    (expected_price - price) / nullif(expected_price, 0) AS discount,
    (expected_price - (price - expected_price * 0.05)) / nullif(expected_price, 0)
        AS discount_conservative
FROM legs
WHERE ppd_category = 'b' AND hpi IS NOT NULL AND hpi_lag <> 0
