-- uses: marts/time_monthly
-- uses: marts/time_yearly
-- uses: marts/time_year_compare
SELECT *
FROM (
    SELECT 'monthly_trend' AS report_section, * FROM time_monthly
    UNION ALL BY NAME
    SELECT 'yearly_trend' AS report_section, * FROM time_yearly
    UNION ALL BY NAME
    SELECT 'compare_min_vs_max_year_revenue' AS report_section, * FROM time_year_compare
)
