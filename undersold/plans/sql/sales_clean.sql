SELECT
    regexp_replace(regexp_replace(transaction_id, '^\{', ''), '\}$', '') AS transaction_id,
    price,
    CAST(split_part(transfer_date, ' ', 1) AS DATE) AS transfer_date,
    lower(postcode) AS postcode,
    CASE lower(property_type)
        WHEN 'd' THEN 'detached'
        WHEN 's' THEN 'semi-detached'
        WHEN 't' THEN 'terraced'
        WHEN 'f' THEN 'flat/maisonette'
        WHEN 'o' THEN 'other'
    END AS property_type,
    lower(new_build) = 'y' AS new_build,
    lower(tenure) AS tenure,
    lower(paon) AS paon,
    lower(saon) AS saon,
    lower(street) AS street,
    lower(locality) AS locality,
    town_city,
    lower(district) AS district,
    lower(county) AS county,
    lower(ppd_category) AS ppd_category,
    lower(record_status) AS record_status,
    lower(
        paon || ', ' || saon || ', ' || street || ', ' || locality || ', ' || town_city
        || ', ' || district || ', ' || postcode
    ) AS full_address
FROM price_paid
