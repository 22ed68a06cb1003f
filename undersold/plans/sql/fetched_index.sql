-- uses: usable_index_records
SELECT * EXCLUDE (payload_id, position, fetched_at)
FROM usable_index_records
QUALIFY row_number() OVER (
    PARTITION BY region, index_month ORDER BY fetched_at DESC, payload_id DESC, position DESC
) = 1
