-- uses: warehouse/modelled_sales
SELECT store_name, seller_email,
       sum(sale_total_price)::DECIMAL(18, 2) AS revenue,
       count(*) AS order_count,
       (sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) * 0.01)
           ::DECIMAL(18, 2) AS avg_check,
       (rank() OVER (PARTITION BY store_name ORDER BY revenue DESC, seller_email))::INTEGER
           AS rank_in_store,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY store_name), 0)::DOUBLE * 100
           AS store_share_pct
FROM modelled_sales
GROUP BY store_name, seller_email
