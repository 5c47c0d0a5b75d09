-- uses: marts/customer_avg_check
SELECT (rank() OVER (ORDER BY total_revenue DESC, customer_email))::INTEGER AS rank_in_section,
       *
FROM customer_avg_check
QUALIFY rank_in_section <= 10
