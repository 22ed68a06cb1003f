-- uses: located_sales
WITH sales AS (FROM located_sales)
FROM ({{level_lookup}})
