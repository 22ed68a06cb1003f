-- uses: sales_updates_merge
WITH price_paid AS (FROM sales_updates_merge)
FROM ({{resale_discounts}})
