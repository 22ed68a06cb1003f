-- uses: resale_discounts, merged_resale_discounts
SELECT
    transaction_id,
    CASE
        WHEN o.transaction_id IS NULL THEN 'added'
        WHEN n.transaction_id IS NULL THEN 'removed'
        WHEN (o.discount IS NULL) <> (n.discount IS NULL) THEN 'changed'
        WHEN abs(o.discount - n.discount) > 1e-9 THEN 'changed'
    END AS change,
    coalesce(n.region, o.region) AS region,
    o.discount AS old_discount,
    n.discount AS new_discount
FROM resale_discounts o
FULL JOIN merged_resale_discounts n USING (transaction_id)
WHERE change IS NOT NULL
