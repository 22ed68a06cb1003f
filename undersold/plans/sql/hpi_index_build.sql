-- uses: fetched_index
SELECT * FROM fetched_index WHERE index_month BETWEEN DATE '1996-01-01' AND DATE '2019-12-01'
