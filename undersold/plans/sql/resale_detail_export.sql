-- uses: postcode_lookup_build
WITH postcode_areas AS (
    FROM postcode_lookup_build
), winners AS (
    SELECT postcode_area, page_id, row_no
    FROM listed_areas
    JOIN postcode_pages USING (page_id)
    QUALIFY row_number() OVER (
        PARTITION BY postcode_area ORDER BY fetched_at DESC, page_id DESC, row_no DESC
    ) = 1
), further AS (
    SELECT postcode_area, replace(lower(header), ' ', '_') AS name, lower(value) AS value
    FROM winners
    JOIN html_first_table USING (page_id, row_no)
    WHERE name NOT IN ('postcode_area', 'country', 'postcode_area_name')
    QUALIFY column_no = min(column_no) OVER (PARTITION BY postcode_area, name)
), attributes AS (
    SELECT postcode_area AS prefix, list_sort(list(name || '=' || value)) AS texts
    FROM further
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT
    transaction_id, price, transfer_date, postcode, property_type, new_build, tenure, paon, saon,
    street, locality, town_city, district, county, ppd_category, record_status, full_address,
    transfer_date_lag, ppd_category_lag, price_lag, ppd_category_lead, no_of_times_sold,
    months_since_last_sale, prefix AS postcode_area, coalesce(texts, []) AS area_attributes, region,
    hpi, hpi_lag, hpi_ratio, expected_price, discount, discount_conservative
FROM ({{priced_resales}})
LEFT JOIN attributes USING (prefix)
