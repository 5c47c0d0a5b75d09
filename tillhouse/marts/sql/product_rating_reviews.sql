-- uses: marts/product_totals
SELECT product_name, product_category, avg_rating AS avg_product_rating, total_reviews
FROM product_totals
