-- Each sale with the attribute values that the dimensions hold for its members.
-- uses: sources/sales
SELECT sale.* REPLACE (supplier.country AS supplier_country)
FROM (
    SELECT * REPLACE (
        min(customer_first_name) OVER customer AS customer_first_name,
        min(customer_last_name) OVER customer AS customer_last_name,
        min(customer_country) OVER customer AS customer_country,
        min(product_category) OVER product AS product_category,
        min(product_price) OVER product AS product_price,
        min(supplier_name) OVER product AS supplier_name,
        min(store_city) OVER store AS store_city,
        min(store_country) OVER store AS store_country
    ), (sale_total_price * 100)::HUGEINT AS cents
    FROM sales
    WINDOW customer AS (PARTITION BY customer_email),
           product AS (PARTITION BY product_name),
           store AS (PARTITION BY store_name)
) sale
JOIN (SELECT supplier_name, min(supplier_country) AS country FROM sales GROUP BY ALL) supplier
USING (supplier_name)
