-- The rows of a table named sales with the index level that applies to each.
SELECT
    s.*,
    i.index_month,
    CASE
        WHEN s.new_build THEN 'hpi_newbuild'
        WHEN s.property_type = 'detached' THEN 'hpi_detached'
        WHEN s.property_type = 'semi-detached' THEN 'hpi_semidetached'
        WHEN s.property_type = 'terraced' THEN 'hpi_terraced'
        WHEN s.property_type = 'flat/maisonette' THEN 'hpi_flatmaisonette'
        ELSE 'hpi'
    END AS series,
    CASE series
        WHEN 'hpi_newbuild' THEN i.hpi_newbuild
        WHEN 'hpi_detached' THEN i.hpi_detached
        WHEN 'hpi_semidetached' THEN i.hpi_semidetached
        WHEN 'hpi_terraced' THEN i.hpi_terraced
        WHEN 'hpi_flatmaisonette' THEN i.hpi_flatmaisonette
        ELSE i.hpi
    END AS hpi
FROM sales s
LEFT JOIN hpi_monthly i
    ON i.region = s.region AND i.index_month = date_trunc('month', s.transfer_date)::DATE
