-- uses: distinct_dated_sales
WITH spans AS (
    SELECT
        s.region,
        s.transfer_date AS bought,
        coalesce(n.transfer_date, (SELECT max(transfer_date) FROM distinct_dated_sales)) AS ended,
        CASE WHEN n.ppd_category = 'b' THEN 'forced' WHEN n.place > 0 THEN 'other' END AS ending
    FROM distinct_dated_sales s
    LEFT JOIN distinct_dated_sales n ON n.full_address = s.full_address AND n.place = s.place + 1
    WHERE s.ppd_category = 'a' AND s.transfer_date >= DATE '2013-10-01'
), holdings AS (
    SELECT
        *,
        date_diff('month', bought, ended)::INT AS gap,
        (gap - (bought + to_months(gap) > ended)::INT) // 12 AS years
    FROM spans
), counts AS (
    SELECT
        region,
        years_held,
        count(*) AS at_risk,
        count(*) FILTER (years = years_held AND ending = 'forced') AS forced,
        count(*) FILTER (years = years_held AND ending = 'other') AS other_sales
    FROM (SELECT *, unnest(range(years + 1))::INT AS years_held FROM holdings)
    GROUP BY ALL
), survivals AS (
    SELECT
        *,
        product(1 - (forced + other_sales) / at_risk) OVER so_far AS survival,
        product(1 - (forced + other_sales) / at_risk) OVER (
            so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS before
    FROM counts
    WINDOW so_far AS (PARTITION BY region ORDER BY years_held)
)
SELECT
    * EXCLUDE (before),
    sum(forced / at_risk * coalesce(before, 1)) OVER (PARTITION BY region ORDER BY years_held)
        AS forced_incidence
FROM survivals
