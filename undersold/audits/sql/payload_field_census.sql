-- uses: json_records_flatten
SELECT
    field,
    kind,
    CASE WHEN field LIKE 'ukhpi:%' THEN field[7:] END AS short_name,
    count(*) AS record_count,
    count(DISTINCT payload_id) AS payload_count,
    count(*) / (SELECT count(*) FROM json_records_extract) AS record_share
FROM json_records_flatten
GROUP BY field, kind
