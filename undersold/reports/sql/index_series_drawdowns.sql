-- uses: usable_index_records, json_records_flatten
WITH winners AS (
    SELECT region, index_month, payload_id, position
    FROM usable_index_records
    WHERE index_month BETWEEN DATE '1996-01-01' AND DATE '2019-12-01'
    QUALIFY row_number() OVER (
        PARTITION BY region, index_month ORDER BY fetched_at DESC, payload_id DESC, position DESC
    ) = 1
), levels AS (
    SELECT
        region, index_month,
        concat_ws('_', 'hpi', nullif(lower(field[22:]), '')) AS series,
        CASE WHEN regexp_full_match(text_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(text_value AS DOUBLE) ELSE number_value END AS level
    FROM winners
    JOIN json_records_flatten USING (payload_id, position)
    WHERE starts_with(field, 'ukhpi:housePriceIndex')
), falls AS (
    SELECT
        *,
        max(level) OVER (PARTITION BY region, series ORDER BY index_month) AS peak,
        1 - level / peak AS fall
    FROM levels
    WHERE level > 0 AND series <> 'hpi_sa'
), troughs AS (
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY region, series ORDER BY fall DESC, index_month) = 1
)
SELECT
    region, series,
    count(*) AS month_count,
    max(t.fall) AS max_fall,
    min(f.index_month) FILTER (t.fall > 0 AND f.level = t.peak) AS peak_month,
    min(t.index_month) FILTER (t.fall > 0) AS trough_month,
    min(f.index_month) FILTER (t.fall > 0 AND f.level >= t.peak AND f.index_month > t.index_month)
        AS recovery_month
FROM falls f
JOIN troughs t USING (region, series)
GROUP BY ALL
