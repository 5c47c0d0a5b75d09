-- uses: warehouse/modelled_sales
SELECT year(sale_date)::INTEGER AS cal_year, product_category, customer_country,
       sum(sale_total_price)::DECIMAL(18, 2) AS revenue,
       sum(sale_quantity)::BIGINT AS total_quantity,
       count(*) AS order_count,
       (sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) * 0.01)
           ::DECIMAL(18, 2) AS avg_check
FROM modelled_sales
GROUP BY CUBE (cal_year, product_category, customer_country)
HAVING count(*) > 0
