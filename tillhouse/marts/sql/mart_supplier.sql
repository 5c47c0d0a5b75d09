-- uses: marts/supplier_top_by_revenue
-- uses: marts/supplier_avg_price
-- uses: marts/supplier_country_mix
SELECT *
FROM (
    SELECT 'top5_by_revenue' AS report_section, * FROM supplier_top_by_revenue
    UNION ALL BY NAME
    SELECT 'avg_catalog_price' AS report_section, * FROM supplier_avg_price
    UNION ALL BY NAME
    SELECT 'revenue_mix_by_supplier_country' AS report_section, * FROM supplier_country_mix
)
