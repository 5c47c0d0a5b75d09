-- uses: sources/sales
SELECT dimension, natural_key, attribute,
       count(*) AS value_count,
       min(value) AS smallest_value,
       first(value ORDER BY frequency DESC, value) AS commonest_value,
       (sum(frequency) - first(frequency ORDER BY value))::BIGINT AS overridden_rows
FROM (
    SELECT *, count(*) AS frequency
    FROM (
        SELECT 'customer', customer_email, 'customer_country', customer_country FROM sales
        UNION ALL SELECT 'store', store_name, 'store_city', store_city FROM sales
        UNION ALL SELECT 'store', store_name, 'store_country', store_country FROM sales
        UNION ALL SELECT 'supplier', supplier_name, 'supplier_country', supplier_country FROM sales
        UNION ALL SELECT 'product', product_name, 'product_category', product_category FROM sales
        UNION ALL SELECT 'product', product_name, 'supplier_name', supplier_name FROM sales
    ) claims(dimension, natural_key, attribute, value)
    GROUP BY ALL
)
GROUP BY dimension, natural_key, attribute
HAVING count(*) > 1
