-- uses: warehouse/modelled_sales
SELECT (rank() OVER (ORDER BY sum(sale_total_price) DESC, supplier_name))::INTEGER
           AS rank_in_section,
       supplier_name, supplier_country,
       sum(sale_total_price)::DECIMAL(18, 2) AS revenue,
       (sign(sum(price)) * ((2 * abs(sum(price)) + count(*)) // (2 * count(*))) * 0.01)
           ::DECIMAL(18, 2) AS avg_product_price
FROM (SELECT *, (product_price * 100)::HUGEINT AS price FROM modelled_sales)
GROUP BY supplier_name, supplier_country
QUALIFY rank_in_section <= 5
