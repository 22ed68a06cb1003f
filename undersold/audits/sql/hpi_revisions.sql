-- uses: usable_index_records
WITH published AS (
    FROM usable_index_records
    QUALIFY position = max(position) OVER (PARTITION BY payload_id, region, index_month)
)
SELECT
    region,
    index_month,
    payload_id,
    lag(payload_id) OVER fetches AS previous_payload_id,
    hpi,
    lag(hpi) OVER fetches AS previous_hpi,
    hpi - previous_hpi AS revision
FROM published
WHERE hpi IS NOT NULL
WINDOW fetches AS (PARTITION BY region, index_month ORDER BY fetched_at, payload_id)
QUALIFY hpi <> previous_hpi
