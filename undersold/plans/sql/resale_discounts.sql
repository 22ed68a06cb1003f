-- uses: priced_resales
SELECT
    transaction_id, region, full_address, postcode, district, property_type, tenure, new_build,
    transfer_date, price, transfer_date_lag, price_lag, months_since_last_sale, hpi, hpi_lag,
    hpi_ratio, expected_price, discount, discount_conservative
FROM priced_resales
