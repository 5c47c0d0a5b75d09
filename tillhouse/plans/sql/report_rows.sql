-- The rows of all six report tables.
-- uses: marts/mart_product, marts/mart_customer, marts/mart_time
-- uses: marts/mart_store, marts/mart_supplier, marts/mart_quality
SELECT 'rpt_sales_by_product' AS table_name, * FROM mart_product
UNION ALL BY NAME
SELECT 'rpt_sales_by_customer' AS table_name, *, total_revenue AS revenue FROM mart_customer
UNION ALL BY NAME
SELECT 'rpt_sales_by_time' AS table_name, * FROM mart_time
UNION ALL BY NAME
SELECT 'rpt_sales_by_store' AS table_name, * FROM mart_store
UNION ALL BY NAME
SELECT 'rpt_sales_by_supplier' AS table_name, * FROM mart_supplier
UNION ALL BY NAME
SELECT 'rpt_product_quality' AS table_name, * FROM mart_quality
