-- uses: linked_sales
SELECT
    transaction_id, full_address, transfer_date, price, ppd_category, transfer_date_lag,
    ppd_category_lag, price_lag, ppd_category_lead, no_of_times_sold, months_since_last_sale
FROM linked_sales
