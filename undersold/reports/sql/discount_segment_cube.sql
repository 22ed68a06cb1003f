-- uses: resale_discounts
SELECT
    grouping(region, property_type, tenure, sale_year)::INT AS rolled_up,
    region, property_type, tenure, sale_year,
    count(*) AS resale_count,
    avg(discount) AS discount,
    avg(discount_conservative) AS discount_conservative
FROM (SELECT *, year(transfer_date)::INT AS sale_year FROM resale_discounts WHERE discount > 0)
GROUP BY CUBE (region, property_type, tenure, sale_year)
HAVING count(*) > 0
