-- uses: property_valuations, resale_discounts
WITH falls AS (
    SELECT earlier.region, max(1 - later.hpi / earlier.hpi) AS fall
    FROM hpi_monthly earlier
    JOIN hpi_monthly later
        ON later.region = earlier.region AND later.index_month >= earlier.index_month
    WHERE earlier.hpi > 0 AND later.hpi > 0
    GROUP BY ALL
), outcomes AS (
    SELECT
        scenario, region, h.full_address, h.price,
        year(h.transfer_date)::INTEGER AS purchase_year,
        CASE scenario WHEN 'downturn' THEN coalesce(fall, 0) ELSE 0 END AS market_fall,
        h.price - market_value * (1 - market_fall) * (1 - discount) AS shortfall
    FROM property_valuations h
    JOIN resale_discounts USING (region)
    LEFT JOIN falls USING (region)
    CROSS JOIN (VALUES ('current'), ('downturn')) scenarios(scenario)
    WHERE market_value IS NOT NULL AND discount > 0
), homes AS (
    SELECT
        scenario, region, purchase_year, market_fall, full_address, price,
        avg((shortfall > 0.01)::INTEGER) AS chance,
        avg(CASE WHEN shortfall > 0.01 THEN shortfall ELSE 0 END) AS mean_loss
    FROM outcomes
    GROUP BY ALL
)
SELECT
    scenario, region, purchase_year, market_fall,
    count(*) AS home_count,
    sum(price)::DOUBLE AS purchase_value,
    avg(chance) AS loss_probability,
    sum(mean_loss) AS expected_loss,
    sum(mean_loss) / sum(price) AS loss_rate
FROM homes
GROUP BY ALL
