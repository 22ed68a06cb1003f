-- uses: sales_clean
SELECT
    full_address, transfer_date, price,
    count(*) AS row_count,
    count(DISTINCT transaction_id) AS id_count,
    min(transaction_id) AS first_id
FROM sales_clean
WHERE full_address IS NOT NULL AND transfer_date IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
