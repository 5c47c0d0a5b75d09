-- uses: sources/sales, warehouse/dim_customers, analytics/customer_identity_groups
SELECT customer_id, customer_email, customer_country, people.* EXCLUDE (survivor)
FROM (
    SELECT coalesce(person_email, customer_email) AS survivor,
           count(DISTINCT customer_email) AS email_count,
           count(DISTINCT customer_pet_name) AS pet_count,
           sum(sale_total_price)::DECIMAL(18, 2) AS total_revenue,
           count(*) AS order_count,
           (sign(total_revenue) * 0.01
               * ((abs(sum(sale_total_price) * 200)::HUGEINT + count(*)) // (2 * count(*)))
           )::DECIMAL(18, 2) AS avg_check
    FROM sales LEFT JOIN customer_identity_groups USING (customer_email)
    GROUP BY survivor
) people
JOIN dim_customers ON customer_email = survivor
