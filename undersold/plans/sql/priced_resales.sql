-- uses: indexed_sales
WITH candidates AS (SELECT *, 10000 AS price_floor, 12 AS min_months FROM indexed_sales)
FROM ({{leg_pricing}})
