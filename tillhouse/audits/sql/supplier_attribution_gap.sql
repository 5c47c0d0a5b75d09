-- uses: sources/sales, warehouse/modelled_sales
SELECT supplier_name,
       coalesce(modelled.products, 0) AS product_count,
       sold.revenue::DECIMAL(18, 2) AS revenue_as_sold,
       coalesce(modelled.revenue, 0)::DECIMAL(18, 2) AS revenue_as_modelled,
       (revenue_as_modelled - revenue_as_sold)::DECIMAL(18, 2) AS revenue_gap
FROM (SELECT supplier_name, sum(sale_total_price) AS revenue FROM sales GROUP BY ALL) sold
LEFT JOIN (
    SELECT supplier_name, sum(sale_total_price) AS revenue, count(DISTINCT product_name) AS products
    FROM modelled_sales GROUP BY ALL
) modelled USING (supplier_name)
