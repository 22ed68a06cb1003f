WITH additions AS (
    SELECT DISTINCT
        change_id,
        release_date,
        lower(ppd_category) AS ppd_category,
        release_date - split_part(transfer_date, ' ', 1)::DATE AS days
    FROM price_paid_updates
    WHERE lower(record_status) = 'a' AND transfer_date IS NOT NULL
)
SELECT
    release_date,
    ppd_category,
    count(*) AS sale_count,
    quantile_cont(days, 0.5) AS median_days,
    quantile_cont(days, 0.9) AS p90_days,
    max(days)::INT AS max_days,
    count(*) FILTER (days > 365) AS over_year_count
FROM additions
GROUP BY ALL
