-- uses: sources/sales
WITH members AS (
    SELECT customer_email, date_trunc('month', min(sale_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM sales
    GROUP BY customer_email
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INTEGER AS months_since,
       cohort_size,
       count(DISTINCT customer_email) AS active_customers,
       active_customers / cohort_size AS retention,
       sum(sale_total_price)::DECIMAL(18, 2) AS revenue
FROM sales JOIN members USING (customer_email)
GROUP BY cohort_month, months_since, cohort_size
