-- uses: marts/product_totals
SELECT CASE WHEN count(DISTINCT avg_rating) > 1 AND count(DISTINCT total_quantity) > 1
            THEN corr(avg_rating, total_quantity)
       END AS corr_rating_vs_units
FROM product_totals
