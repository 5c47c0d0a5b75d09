-- uses: sources/sales
SELECT rank() OVER (ORDER BY customer_email) AS customer_id,
       min(COLUMNS('^customer_(first|last)_name$')),
       customer_email,
       min(customer_age)::INTEGER AS customer_age,
       min(COLUMNS('^customer_(country|postal_code)$'))
FROM sales
GROUP BY customer_email
