-- uses: sales_clean
SELECT
    row_number() OVER (
        ORDER BY full_address NULLS FIRST, transfer_date NULLS FIRST, transaction_id
    ) AS position,
    full_address, transfer_date, transaction_id, price, ppd_category
FROM sales_clean
