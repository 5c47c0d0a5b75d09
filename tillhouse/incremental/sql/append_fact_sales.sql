-- uses: sources/sales, sources/feed_sales, incremental/members
SELECT message_id,
       (SELECT count(*) FROM sales) + rank() OVER (ORDER BY message_id) AS sale_id,
       sale_date,
       buyer.appended_id AS customer_id,
       seller.appended_id AS seller_id,
       product.appended_id AS product_id,
       store.appended_id AS store_id,
       sale_quantity::INTEGER AS quantity,
       sale_total_price::DECIMAL(18, 2) AS total_price
FROM feed_sales
JOIN members buyer ON buyer.dimension = 'customer' AND buyer.natural_key = customer_email
JOIN members seller ON seller.dimension = 'seller' AND seller.natural_key = seller_email
JOIN members product ON product.dimension = 'product' AND product.natural_key = product_name
JOIN members store ON store.dimension = 'store' AND store.natural_key = store_name
