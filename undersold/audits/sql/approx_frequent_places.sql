-- uses: sales_clean
SELECT place_kind, place, count(*) AS estimated_count
FROM (SELECT full_address AS address, postcode, lower(town_city) AS town FROM sales_clean)
UNPIVOT (place FOR place_kind IN (address, postcode, town))
GROUP BY ALL
HAVING count(*) > (SELECT count(*) * 0.002 FROM sales_clean)
