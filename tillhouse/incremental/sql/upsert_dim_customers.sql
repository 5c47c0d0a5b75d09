-- uses: sources/feed_sales, incremental/members
SELECT appended_id AS customer_id, customer_first_name, customer_last_name, customer_email,
       customer_age::INTEGER AS customer_age, customer_country, customer_postal_code,
       if(in_sources, 'updated', 'inserted') AS action
FROM feed_sales JOIN members ON dimension = 'customer' AND natural_key = customer_email
QUALIFY rank() OVER (PARTITION BY customer_email ORDER BY sent_at DESC, message_id DESC) = 1
