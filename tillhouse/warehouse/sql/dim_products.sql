-- uses: sources/sales, warehouse/dim_suppliers
SELECT rank() OVER (ORDER BY product_name) AS product_id, product_name,
       min(COLUMNS('^product_(category|brand)$')),
       min(product_price)::DECIMAL(18, 2) AS product_price,
       min(supplier_id) AS supplier_id
FROM sales JOIN dim_suppliers USING (supplier_name)
GROUP BY product_name
