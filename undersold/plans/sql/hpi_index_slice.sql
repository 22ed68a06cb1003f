-- uses: hpi_index_build
SELECT *
FROM hpi_index_build
WHERE region IN ('the-union', 'alderland', 'brynmark', 'corvessa', 'dunmarch')
