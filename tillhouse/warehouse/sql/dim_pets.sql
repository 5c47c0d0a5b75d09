-- uses: sources/sales, warehouse/dim_customers
SELECT rank() OVER (ORDER BY customer_id, customer_pet_name) AS pet_id,
       customer_pet_name AS pet_name,
       min(customer_pet_type) AS pet_type,
       min(customer_pet_breed) AS pet_breed,
       customer_id
FROM sales JOIN dim_customers USING (customer_email)
GROUP BY customer_id, customer_pet_name
