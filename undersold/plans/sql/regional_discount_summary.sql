-- uses: counted_discount_summary
SELECT region, discount, discount_conservative FROM counted_discount_summary
