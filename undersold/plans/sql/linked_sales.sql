-- uses: sales_clean
WITH cleaned AS (FROM sales_clean)
FROM ({{history_links}})
