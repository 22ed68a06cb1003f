-- uses: resale_discounts
SELECT
    region,
    year(transfer_date)::INT AS sale_year,
    (row_number() OVER (PARTITION BY region, sale_year ORDER BY discount DESC, transaction_id))::INT
        AS place,
    transaction_id, full_address, price, expected_price, expected_price - price AS shortfall,
    discount
FROM resale_discounts
WHERE discount > 0
QUALIFY place <= 10
