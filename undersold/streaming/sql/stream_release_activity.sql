SELECT
    release_date,
    coalesce(lower(country), 'unknown') AS region,
    count(*) FILTER (lower(record_status) = 'a') AS added,
    count(*) FILTER (lower(record_status) = 'c') AS changed,
    count(*) FILTER (lower(record_status) = 'd') AS deleted,
    count(*) FILTER (coalesce(lower(record_status), '') NOT IN ('a', 'c', 'd')) AS invalid,
    count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE - release_date > 7) AS late
FROM (SELECT DISTINCT * FROM price_paid_updates)
LEFT JOIN postcode_areas ON lower(postcode_area) = left(lower(postcode), 2)
GROUP BY ALL
