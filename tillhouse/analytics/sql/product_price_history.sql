-- Days of one version are equally far apart in the product's days and in its days at that price.
-- uses: sources/sales
WITH days AS (
    SELECT product_name, sale_date, min(product_price)::DECIMAL(18, 2) AS price, count(*) AS orders
    FROM sales GROUP BY ALL
), runs AS (
    SELECT *, rank() OVER (PARTITION BY product_name ORDER BY sale_date)
              - rank() OVER (PARTITION BY product_name, price ORDER BY sale_date) AS run
    FROM days
)
SELECT product_name, (rank() OVER in_order)::INTEGER AS version_no, price AS product_price,
       min(sale_date) AS valid_from, lead(min(sale_date)) OVER in_order AS valid_to,
       sum(orders)::BIGINT AS order_count
FROM runs
GROUP BY product_name, price, run
WINDOW in_order AS (PARTITION BY product_name ORDER BY min(sale_date))
