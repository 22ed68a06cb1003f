-- uses: deciding_changes
SELECT
    transaction_id, change_id, release_date, is_deleted,
    transaction_id IN (SELECT transaction_id FROM price_paid) AS in_base,
    CASE WHEN NOT is_deleted THEN price END AS price,
    CASE WHEN NOT is_deleted THEN transfer_date END AS transfer_date,
    CASE WHEN NOT is_deleted THEN ppd_category END AS ppd_category
FROM deciding_changes
