-- uses: sources/sales
SELECT row_number() OVER (
           ORDER BY sale_date, customer_id, product_id, store_id, total_price, seller_id, quantity
       ) AS sale_id, *
FROM (
    SELECT sale_date,
           dense_rank() OVER (ORDER BY customer_email) AS customer_id,
           dense_rank() OVER (ORDER BY seller_email) AS seller_id,
           dense_rank() OVER (ORDER BY product_name) AS product_id,
           dense_rank() OVER (ORDER BY store_name) AS store_id,
           sale_quantity::INTEGER AS quantity,
           sale_total_price::DECIMAL(18, 2) AS total_price
    FROM sales
)
