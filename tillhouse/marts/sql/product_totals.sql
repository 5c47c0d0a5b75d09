-- uses: warehouse/modelled_sales
SELECT product_name, product_category,
       count(*) AS order_count,
       sum(sale_quantity)::BIGINT AS total_quantity,
       sum(sale_total_price)::DECIMAL(18, 2) AS revenue,
       sum((product_rating * 100)::HUGEINT) AS rating_hundredths,
       rating_hundredths::DOUBLE / (100 * order_count) AS avg_rating,
       sum(product_reviews)::BIGINT AS total_reviews
FROM modelled_sales
GROUP BY product_name, product_category
