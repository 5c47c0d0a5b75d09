-- uses: warehouse/modelled_sales
SELECT *,
       revenue::DOUBLE / nullif(CASE geo_level
           WHEN 'city' THEN sum(revenue) OVER (PARTITION BY geo_level, geo_country)
           WHEN 'country' THEN sum(revenue) OVER (PARTITION BY geo_level)
       END, 0)::DOUBLE * 100 AS share_pct
FROM (
    SELECT CASE grouping(store_country, store_city)
               WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total'
           END AS geo_level,
           store_country AS geo_country, store_city AS geo_city,
           sum(sale_total_price)::DECIMAL(18, 2) AS revenue,
           count(*) AS order_count,
           count(DISTINCT customer_email) AS customer_count
    FROM modelled_sales
    GROUP BY ROLLUP (store_country, store_city)
    HAVING count(*) > 0
)
