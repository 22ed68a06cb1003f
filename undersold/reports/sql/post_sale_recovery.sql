-- uses: repeat_sale_pairs
SELECT
    f.transaction_id, f.region, f.discount,
    n.transaction_id AS next_transaction_id,
    n.months_since_last_sale AS months_to_next,
    n.price AS next_price,
    n.price / (f.price * n.hpi_ratio) - 1 AS buyer_gain,
    1 - n.price / (f.price_lag * f.hpi_ratio * n.hpi_ratio) AS remaining_discount
FROM repeat_sale_pairs f
JOIN repeat_sale_pairs n ON n.transaction_id_lag = f.transaction_id
WHERE f.ppd_category_lag = 'a' AND f.ppd_category = 'b' AND n.ppd_category = 'a'
    AND f.hpi_ratio IS NOT NULL AND n.hpi_ratio IS NOT NULL
