-- uses: warehouse/modelled_sales
SELECT customer_country,
       count(DISTINCT customer_email) AS country_customer_count,
       count(DISTINCT customer_email) / (SELECT count(DISTINCT customer_email) FROM modelled_sales)
           AS country_share_pct
FROM modelled_sales
GROUP BY customer_country
