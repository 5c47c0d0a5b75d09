-- Lists every subset of up to four products of every basket.
-- uses: sources/sales
WITH RECURSIVE contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_email, store_name, sale_date) AS basket,
                    product_name
    FROM sales
), subsets AS (
    SELECT basket, [product_name] AS names FROM contents
    UNION ALL
    SELECT basket, list_append(names, product_name)
    FROM subsets JOIN contents USING (basket)
    WHERE len(names) < 4 AND product_name > names[-1]
)
SELECT names[1] AS product_1, names[2] AS product_2, names[3] AS product_3, names[4] AS product_4,
       len(names)::INTEGER AS set_size, count(*) AS basket_count,
       count(*) / (SELECT max(basket) FROM contents) AS support
FROM subsets
WHERE len(names) > 1
GROUP BY names
HAVING count(*) >= 5
