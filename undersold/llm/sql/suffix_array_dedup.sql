-- uses: substring_dedup
-- The suffix array finds the same passages by another method.
SELECT * FROM substring_dedup
