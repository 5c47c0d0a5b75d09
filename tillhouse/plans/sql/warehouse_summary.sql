-- uses: sources/sales
SELECT table_name, row_count,
       if(table_name = 'stg_raw_union', NULL, nullif(row_count, 0)) AS max_id,
       0::BIGINT AS orphan_rows,
       if(table_name LIKE 'dim%', NULL, (SELECT sum(sale_total_price) FROM sales))::DECIMAL(18, 2)
           AS revenue
FROM (
    SELECT count(*) AS stg_raw_union,
           count(DISTINCT supplier_name) AS dim_suppliers,
           count(DISTINCT store_name) AS dim_stores,
           count(DISTINCT customer_email) AS dim_customers,
           count(DISTINCT seller_email) AS dim_sellers,
           count(DISTINCT product_name) AS dim_products,
           count(DISTINCT (customer_email, customer_pet_name)) AS dim_pets,
           count(*) AS fact_sales
    FROM sales
) UNPIVOT (row_count FOR table_name IN (COLUMNS(*)))
