-- The linked histories of the distinct sales that have an address and a date.
WITH dated AS (SELECT DISTINCT * FROM price_paid WHERE transfer_date IS NOT NULL)
FROM (WITH price_paid AS (FROM dated) FROM ({{located_sales}}))
WHERE full_address IS NOT NULL
