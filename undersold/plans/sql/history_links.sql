-- The rows of a table named cleaned with their neighbours; place numbers each address's history.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY full_address ORDER BY transfer_date NULLS FIRST, transaction_id
    ) AS place
    FROM cleaned
    WHERE full_address IS NOT NULL
), linked AS (
    SELECT
        *,
        lag(transaction_id) OVER history AS transaction_id_lag,
        lag(transfer_date) OVER history AS transfer_date_lag,
        lag(ppd_category) OVER history AS ppd_category_lag,
        lag(price) OVER history AS price_lag,
        lead(ppd_category) OVER history AS ppd_category_lead,
        count(*) OVER (PARTITION BY full_address) AS no_of_times_sold,
        date_diff('month', lag(transfer_date) OVER history, transfer_date)::INT AS gap
    FROM numbered
    WINDOW history AS (PARTITION BY full_address ORDER BY place)
)
SELECT
    * EXCLUDE (gap),
    gap - (transfer_date_lag + to_months(gap) > transfer_date)::INT AS months_since_last_sale
FROM linked
UNION ALL BY NAME
SELECT *, 0 AS no_of_times_sold FROM cleaned WHERE full_address IS NULL
