-- uses: marts/product_totals
SELECT (rank() OVER (ORDER BY total_quantity DESC, product_name))::INTEGER AS rank_in_section,
       product_name, product_category, total_quantity, revenue
FROM product_totals
QUALIFY rank_in_section <= 10
