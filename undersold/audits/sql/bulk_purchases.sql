-- uses: sales_clean, resale_discounts
SELECT
    s.postcode, s.transfer_date, s.price,
    count(DISTINCT s.full_address) AS address_count,
    count(*) AS sale_count,
    count(r.discount) AS resale_count,
    avg(r.discount) AS mean_discount
FROM (SELECT DISTINCT * FROM sales_clean) s
LEFT JOIN resale_discounts r USING (transaction_id)
WHERE s.ppd_category = 'b' AND s.full_address IS NOT NULL AND s.postcode <> ''
    AND s.transfer_date IS NOT NULL AND s.price > 10000
GROUP BY ALL
HAVING address_count >= 2
