-- uses: sources/sales, plans/report_rows
WITH sold AS (SELECT coalesce(sum(sale_total_price), 0) AS amount, count(*) AS orders FROM sales)
SELECT layers.*,
       (revenue - sold.amount)::DECIMAL(18, 2) AS revenue_gap,
       revenue_gap = 0 AND coalesce(order_count = sold.orders, true) AS ok
FROM sold, (
    SELECT unnest(['stg_raw_union', 'fact_sales']) AS layer,
           count(*) AS row_count,
           coalesce(sum(sale_total_price), 0)::DECIMAL(18, 2) AS revenue,
           count(*) AS order_count
    FROM sales
    UNION ALL
    SELECT report_section, count(table_name), coalesce(sum(revenue), 0)::DECIMAL(18, 2),
           if(report_section LIKE 'revenue%', NULL, coalesce(sum(order_count), 0))::BIGINT
    FROM (
        SELECT unnest([
            'revenue_by_category', 'avg_check_per_customer', 'monthly_trend', 'yearly_trend',
            'sales_geo_by_city', 'avg_check_per_store', 'revenue_mix_by_supplier_country'
        ]) AS report_section
    ) LEFT JOIN report_rows USING (report_section)
    GROUP BY report_section
) layers
