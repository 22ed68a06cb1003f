-- uses: judged_lines
SELECT
    file_name, fields[1] AS transaction_id, nullif(fields[2], '')::BIGINT AS price,
    fields[3] AS transfer_date, fields[4] AS postcode, fields[5] AS property_type,
    fields[6] AS new_build, fields[7] AS tenure, fields[8] AS paon, fields[9] AS saon,
    fields[10] AS street, fields[11] AS locality, fields[12] AS town_city, fields[13] AS district,
    fields[14] AS county, fields[15] AS ppd_category, fields[16] AS record_status
FROM judged_lines
WHERE reason IS NULL
