-- uses: warehouse/modelled_sales
SELECT product_category, date_trunc('month', sale_date)::DATE AS month,
       sum(sale_total_price)::DECIMAL(18, 2) AS revenue
FROM modelled_sales
GROUP BY ALL
