-- uses: located_sales
WITH prefixes AS (
    SELECT
        prefix,
        count(*) AS sale_count,
        count(*) FILTER (ppd_category = 'b') AS b_count,
        regexp_extract(prefix, '^[a-z]*') AS letters
    FROM located_sales
    WHERE region = 'unknown' AND postcode IS NOT NULL
    GROUP BY prefix
)
SELECT p.*, lower(a.country) AS letters_country
FROM prefixes p
LEFT JOIN postcode_areas a ON lower(a.postcode_area) = p.letters
