-- uses: sources/sales
SELECT rank() OVER (ORDER BY store_name) AS store_id, store_name,
       min(COLUMNS('^store_(location|city|state|country|phone|email)$'))
FROM sales
GROUP BY store_name
