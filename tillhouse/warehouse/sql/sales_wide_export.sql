-- uses: warehouse/modelled_sales
SELECT sale_date, customer_email, customer_country, seller_email,
       product_name, product_category, product_price::DECIMAL(18, 2) AS product_price,
       supplier_name, supplier_country, store_name, store_city, store_country,
       sale_quantity::INTEGER AS quantity, sale_total_price::DECIMAL(18, 2) AS total_price
FROM modelled_sales
