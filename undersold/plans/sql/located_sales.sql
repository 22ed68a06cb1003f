-- uses: linked_sales
SELECT s.*, left(s.postcode, 2) AS prefix, coalesce(lower(a.country), 'unknown') AS region
FROM linked_sales s
LEFT JOIN postcode_areas a ON lower(a.postcode_area) = left(s.postcode, 2)
