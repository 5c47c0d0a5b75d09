-- uses: sources/sales, warehouse/dim_stores
SELECT rank() OVER (ORDER BY seller_email) AS seller_id,
       min(COLUMNS('^seller_(first|last)_name$')),
       seller_email,
       min(store_id) AS store_id
FROM sales JOIN dim_stores USING (store_name)
GROUP BY seller_email
