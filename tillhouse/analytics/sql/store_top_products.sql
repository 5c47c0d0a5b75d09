-- uses: sources/sales
SELECT store_name,
       (rank() OVER (PARTITION BY store_name ORDER BY sum(sale_quantity) DESC, product_name))
           ::INTEGER AS rank_in_store,
       product_name,
       sum(sale_quantity)::BIGINT AS total_quantity,
       sum(sale_total_price)::DECIMAL(18, 2) AS revenue,
       total_quantity / nullif(sum(total_quantity) OVER (PARTITION BY store_name), 0) AS units_share
FROM sales
GROUP BY store_name, product_name
QUALIFY rank_in_store <= 10
