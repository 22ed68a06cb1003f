-- uses: sale_versions
SELECT
    transaction_id, version_no, change_id, valid_from, valid_to, price, transfer_date, postcode,
    ppd_category
FROM sale_versions
