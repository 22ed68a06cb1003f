-- uses: resale_discounts
SELECT transaction_id, region, transfer_date, price, expected_price, discount, discount_conservative
FROM resale_discounts
