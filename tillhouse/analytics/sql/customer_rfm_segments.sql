-- uses: sources/sales
SELECT *, concat(recency_score, frequency_score, monetary_score) AS segment
FROM (
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
               AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER
               AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER ())::INTEGER
               AS monetary_score
    FROM (
        SELECT customer_email,
               ((SELECT max(sale_date) FROM sales) - max(sale_date))::INTEGER AS recency_days,
               count(*) AS order_count,
               sum(sale_total_price)::DECIMAL(18, 2) AS total_revenue
        FROM sales
        GROUP BY customer_email
    )
)
