-- uses: warehouse/modelled_sales
SELECT year(sale_date)::INTEGER AS cal_year, month(sale_date)::INTEGER AS cal_month,
       sum(sale_total_price)::DECIMAL(18, 2) AS revenue,
       count(*) AS order_count,
       (sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) * 0.01)
           ::DECIMAL(18, 2) AS avg_order_value
FROM modelled_sales
GROUP BY ALL
