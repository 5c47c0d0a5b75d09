-- Every member of the sources and the feed. Appending numbers the sources' own first.
-- uses: sources/sales, sources/feed_sales
SELECT dimension, natural_key, bool_or(is_old) AS in_sources,
       rank() OVER (PARTITION BY dimension ORDER BY bool_or(is_old) DESC, natural_key)
           AS appended_id
FROM (
    SELECT customer_email AS customer, seller_email AS seller, product_name AS product,
           store_name AS store, supplier_name AS supplier, source IS NOT NULL AS is_old
    FROM (FROM sales UNION ALL BY NAME FROM feed_sales)
) UNPIVOT (natural_key FOR dimension IN (customer, seller, product, store, supplier))
GROUP BY dimension, natural_key
