-- uses: located_sales
SELECT transaction_id, postcode, prefix, region FROM located_sales
