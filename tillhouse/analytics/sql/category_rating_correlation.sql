-- uses: marts/product_totals
SELECT product_category, count(*) AS product_count,
       CASE WHEN count(DISTINCT avg_rating) > 1 AND count(DISTINCT total_quantity) > 1
            THEN corr(avg_rating, total_quantity)
       END AS corr_rating_vs_units,
       CASE WHEN count(DISTINCT avg_rating) > 1
            THEN regr_slope(total_quantity, avg_rating)
       END AS units_per_rating_point
FROM product_totals
GROUP BY product_category
