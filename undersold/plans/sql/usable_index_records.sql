-- uses: json_records_flatten
WITH fields AS (
    SELECT
        *,
        CASE WHEN kind = 'string' THEN text_value END AS text,
        CASE
            WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN text::DOUBLE
            ELSE number_value
        END AS level
    FROM json_records_flatten
), records AS (
    SELECT
        payload_id,
        position,
        max(text) FILTER (field = 'ukhpi:refRegion_@id') AS uri,
        max(text) FILTER (field = 'ukhpi:refMonth_@value') AS month_text,
        max(level) FILTER (field = 'ukhpi:housePriceIndex') AS hpi,
        max(level) FILTER (field = 'ukhpi:housePriceIndexDetached') AS hpi_detached,
        max(level) FILTER (field = 'ukhpi:housePriceIndexSemiDetached') AS hpi_semidetached,
        max(level) FILTER (field = 'ukhpi:housePriceIndexTerraced') AS hpi_terraced,
        max(level) FILTER (field = 'ukhpi:housePriceIndexFlatMaisonette') AS hpi_flatmaisonette,
        max(level) FILTER (field = 'ukhpi:housePriceIndexNewBuild') AS hpi_newbuild
    FROM fields
    GROUP BY payload_id, position
)
SELECT
    regexp_extract(uri, '[^/]*$') AS region,
    TRY_CAST(month_text || '-01' AS DATE) AS index_month,
    r.* EXCLUDE (uri, month_text),
    p.fetched_at
FROM records r
JOIN hpi_payloads p ON p.payload_id = r.payload_id
WHERE uri IS NOT NULL AND regexp_full_match(month_text, '\d{4}-(0[1-9]|1[0-2])')
