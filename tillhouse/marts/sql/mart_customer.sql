-- uses: marts/customer_top_by_spend
-- uses: marts/customer_by_country
-- uses: marts/customer_avg_check
SELECT report_section, rank_in_section, customer_email, customer_first_name, customer_last_name,
       customer_country, country_customer_count, country_share_pct, total_revenue, order_count,
       avg_check
FROM (
    SELECT 'top10_by_spend' AS report_section, * FROM customer_top_by_spend
    UNION ALL BY NAME
    SELECT 'customer_distribution_by_country' AS report_section, * FROM customer_by_country
    UNION ALL BY NAME
    SELECT 'avg_check_per_customer' AS report_section, * FROM customer_avg_check
)
