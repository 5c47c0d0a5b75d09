-- uses: marts/store_top_by_revenue
-- uses: marts/store_geo
-- uses: marts/store_avg_check
SELECT report_section, rank_in_section, store_name, store_city, store_country, geo_city,
       geo_country, revenue, order_count, avg_check
FROM (
    SELECT 'top5_by_revenue' AS report_section, * FROM store_top_by_revenue
    UNION ALL BY NAME
    SELECT 'sales_geo_by_city' AS report_section, * FROM store_geo
    UNION ALL BY NAME
    SELECT 'avg_check_per_store' AS report_section, * FROM store_avg_check
)
