-- uses: listed_areas
SELECT postcode_area, country
FROM listed_areas
JOIN postcode_pages USING (page_id)
QUALIFY row_number() OVER (
    PARTITION BY postcode_area ORDER BY fetched_at DESC, page_id DESC, row_no DESC
) = 1
