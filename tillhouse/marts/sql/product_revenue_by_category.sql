-- uses: warehouse/modelled_sales
SELECT product_category,
       sum(sale_quantity)::BIGINT AS total_quantity,
       sum(sale_total_price)::DECIMAL(18, 2) AS revenue
FROM modelled_sales
GROUP BY ALL
