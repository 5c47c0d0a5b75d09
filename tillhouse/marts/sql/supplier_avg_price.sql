-- uses: warehouse/modelled_sales
SELECT supplier_name, supplier_country,
       (sign(sum(price)) * ((2 * abs(sum(price)) + count(*)) // (2 * count(*))) * 0.01)
           ::DECIMAL(18, 2) AS avg_product_price
FROM (
    SELECT DISTINCT product_name, supplier_name, supplier_country,
                    (product_price * 100)::HUGEINT AS price
    FROM modelled_sales
)
GROUP BY ALL
