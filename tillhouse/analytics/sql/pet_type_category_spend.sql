-- uses: warehouse/modelled_sales
SELECT customer_pet_type AS pet_type, product_category,
       count(DISTINCT (customer_email, customer_pet_name)) AS pet_count,
       sum(sale_total_price)::DECIMAL(18, 2) AS revenue,
       (sign(sum(cents)) * ((2 * abs(sum(cents)) + pet_count) // (2 * pet_count)) * 0.01)
           ::DECIMAL(18, 2) AS revenue_per_pet,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY pet_type), 0)::DOUBLE * 100
           AS pet_type_share_pct
FROM modelled_sales
GROUP BY customer_pet_type, product_category
