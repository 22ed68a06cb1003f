-- uses: indexed_sales, resale_discounts
SELECT transaction_id, s.region, s.transfer_date, CASE
    WHEN s.full_address IS NULL THEN 'no_address'
    WHEN ppd_category_lag IS DISTINCT FROM 'a' THEN 'no_ordinary_previous'
    WHEN s.price IS NULL OR s.price <= 10000 THEN 'price'
    WHEN s.transfer_date IS NULL OR s.transfer_date < DATE '2013-10-01' THEN 'too_early'
    WHEN s.property_type IS NULL OR s.property_type = 'other' THEN 'type'
    WHEN s.months_since_last_sale IS NULL OR s.months_since_last_sale <= 12 THEN 'held_briefly'
    WHEN s.region = 'unknown' THEN 'no_region'
    WHEN index_month IS NULL THEN 'no_index_month'
    WHEN discount IS NULL THEN 'no_discount'
    WHEN discount <= 0 THEN 'not_positive'
    ELSE 'counted'
END AS outcome
FROM indexed_sales s
LEFT JOIN resale_discounts USING (transaction_id)
WHERE ppd_category = 'b'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY place) = 1
