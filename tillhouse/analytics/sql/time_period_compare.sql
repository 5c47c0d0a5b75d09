-- uses: analytics/category_months
SELECT now.product_category,
       year(now.month)::INTEGER AS cal_year, month(now.month)::INTEGER AS cal_month,
       now.revenue,
       month_ago.revenue AS prev_month_revenue,
       year_ago.revenue AS prev_year_revenue,
       (now.revenue - month_ago.revenue)::DOUBLE / nullif(month_ago.revenue, 0)::DOUBLE * 100
           AS month_change_pct,
       (now.revenue - year_ago.revenue)::DOUBLE / nullif(year_ago.revenue, 0)::DOUBLE * 100
           AS year_change_pct
FROM category_months now
LEFT JOIN category_months month_ago ON month_ago.product_category = now.product_category
                                   AND month_ago.month = now.month - INTERVAL 1 MONTH
LEFT JOIN category_months year_ago ON year_ago.product_category = now.product_category
                                  AND year_ago.month = now.month - INTERVAL 1 YEAR
