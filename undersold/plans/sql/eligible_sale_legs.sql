-- uses: linked_sales
WITH candidates AS (SELECT *, 10000 AS price_floor, 12 AS min_months FROM linked_sales)
SELECT * EXCLUDE (place, transaction_id_lag, price_floor, min_months)
FROM ({{leg_filter}})
