-- The eligible rows of a table named candidates, which has a price_floor and a min_months.
SELECT *
FROM candidates
WHERE (
        (ppd_category = 'a' AND ppd_category_lead = 'b')
        OR (
            ppd_category = 'b' AND ppd_category_lag = 'a'
            AND transfer_date >= DATE '2013-10-01' AND months_since_last_sale > min_months
        )
    )
    AND price > price_floor
    AND postcode IS NOT NULL
    AND property_type <> 'other'
    AND no_of_times_sold >= 2
