-- uses: marts/quality_extremes
-- uses: marts/quality_top_reviews
-- uses: marts/quality_corr
-- uses: marts/quality_quadrants
SELECT report_section, rank_in_section, product_name, product_category, extreme_kind, avg_rating,
       total_reviews, total_units_sold, corr_rating_vs_units, rating_popularity_bucket
FROM (
    SELECT 'extreme_avg_rating' AS report_section, * FROM quality_extremes
    UNION ALL BY NAME
    SELECT 'top_by_review_count' AS report_section, * FROM quality_top_reviews
    UNION ALL BY NAME
    SELECT 'rating_vs_volume_correlation' AS report_section, * FROM quality_corr
    UNION ALL BY NAME
    SELECT 'rating_popularity_quadrants' AS report_section, * FROM quality_quadrants
)
