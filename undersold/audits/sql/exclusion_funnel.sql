-- uses: indexed_sales, resale_discounts
WITH tested AS (
    SELECT list_transform([
        true,
        s.full_address IS NOT NULL,
        no_of_times_sold >= 2,
        (ppd_category = 'a' AND ppd_category_lead = 'b')
            OR (ppd_category = 'b' AND ppd_category_lag = 'a'),
        s.price > 10000,
        ppd_category = 'a' OR s.transfer_date >= DATE '2013-10-01',
        s.property_type <> 'other',
        ppd_category = 'a' OR s.months_since_last_sale > 12,
        index_month IS NOT NULL,
        r.transaction_id IS NOT NULL,
        r.discount > 0,
        false
    ], lambda passed: coalesce(passed, false)).list_position(false) - 1 AS failed_stage
    FROM indexed_sales s
    LEFT JOIN resale_discounts r ON r.transaction_id = s.transaction_id
), stages AS (
    SELECT unnest(range(11))::INT AS stage_no, unnest([
        'all', 'address', 'repeat', 'pair', 'price', 'start', 'type', 'holding', 'indexed',
        'resale', 'positive'
    ]) AS stage
)
SELECT
    *,
    (SELECT count(*) FROM tested WHERE failed_stage > stage_no) AS remaining,
    (SELECT count(*) FROM tested WHERE failed_stage = stage_no) AS removed
FROM stages
