-- uses: warehouse/modelled_sales
SELECT customer_email, customer_first_name, customer_last_name, customer_country,
       sum(sale_total_price)::DECIMAL(18, 2) AS total_revenue,
       count(*) AS order_count,
       (sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) * 0.01)
           ::DECIMAL(18, 2) AS avg_check
FROM modelled_sales
GROUP BY ALL
