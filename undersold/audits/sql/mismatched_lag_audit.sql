-- uses: priced_resales
SELECT
    transaction_id, region, transaction_id_lag AS price_source_id,
    transfer_date_lag AS price_source_date, index_source_id, index_source_date, discount
FROM priced_resales
WHERE transaction_id_lag <> index_source_id
