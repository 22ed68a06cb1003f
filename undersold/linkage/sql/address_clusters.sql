-- uses: sales_clean
WITH RECURSIVE spellings AS (
    SELECT DISTINCT
        full_address,
        replace(lower(COLUMNS('^(paon|saon|street|locality|town_city|postcode)$')), ' ', '')
    FROM sales_clean
    WHERE full_address IS NOT NULL
), links AS (
    SELECT a.full_address AS here, b.full_address AS there
    FROM spellings a JOIN spellings b USING (paon, saon, postcode)
    WHERE paon <> '' AND postcode <> ''
    UNION
    SELECT a.full_address, b.full_address
    FROM spellings a JOIN spellings b USING (paon, saon, street, locality, town_city)
    WHERE paon <> '' AND street <> '' AND town_city <> ''
), reachable AS (
    SELECT full_address, full_address AS member FROM spellings
    UNION
    SELECT full_address, there FROM reachable JOIN links ON here = member
)
SELECT full_address, min(member) AS cluster_address, count(*) AS cluster_size
FROM reachable
GROUP BY full_address
