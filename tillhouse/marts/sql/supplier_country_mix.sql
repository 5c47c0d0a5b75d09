-- uses: warehouse/modelled_sales
SELECT supplier_country,
       sum(sale_total_price)::DECIMAL(18, 2) AS revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE * 100
           AS revenue_share_in_country_pct
FROM modelled_sales
GROUP BY supplier_country
