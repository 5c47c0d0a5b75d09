-- uses: marts/product_totals
SELECT (rank() OVER (ORDER BY total_reviews DESC, product_name))::INTEGER AS rank_in_section,
       product_name, product_category, total_reviews
FROM product_totals
QUALIFY rank_in_section <= 10
