-- The 50 sale columns with their position, their type, and whether they may be null.
SELECT column_index AS position, column_name, data_type,
       column_name IN ('customer_postal_code', 'seller_postal_code', 'store_state') AS is_optional
FROM duckdb_columns()
WHERE table_name = 'shop_typed'
