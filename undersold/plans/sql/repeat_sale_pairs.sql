-- uses: indexed_sales
SELECT
    s.transaction_id, s.transaction_id_lag, s.full_address, s.region, s.district,
    s.property_type, s.transfer_date, s.transfer_date_lag, s.ppd_category, s.ppd_category_lag,
    s.price, s.price_lag, s.months_since_last_sale,
    ln(s.price / s.price_lag) AS log_return,
    CASE WHEN s.hpi > 0 AND earlier.hpi > 0 THEN s.hpi / earlier.hpi END AS hpi_ratio,
    (s.price_lag * hpi_ratio - s.price) / (s.price_lag * hpi_ratio) AS discount
FROM indexed_sales s
JOIN indexed_sales earlier ON earlier.full_address = s.full_address AND earlier.place = s.place - 1
WHERE s.transaction_id <> earlier.transaction_id
    AND s.transfer_date IS NOT NULL AND earlier.transfer_date IS NOT NULL
    AND s.price > 10000 AND earlier.price > 10000
