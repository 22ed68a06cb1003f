-- uses: deciding_changes
SELECT DISTINCT * FROM price_paid ANTI JOIN deciding_changes USING (transaction_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, release_date, is_deleted) FROM deciding_changes WHERE NOT is_deleted
