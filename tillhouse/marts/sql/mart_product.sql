-- uses: marts/product_top_by_units
-- uses: marts/product_revenue_by_category
-- uses: marts/product_rating_reviews
SELECT report_section, rank_in_section, product_name, product_category, total_quantity, revenue,
       avg_product_rating, total_reviews
FROM (
    SELECT 'top10_by_units' AS report_section, * FROM product_top_by_units
    UNION ALL BY NAME
    SELECT 'revenue_by_category' AS report_section, * FROM product_revenue_by_category
    UNION ALL BY NAME
    SELECT 'product_avg_rating_and_reviews' AS report_section, * FROM product_rating_reviews
)
