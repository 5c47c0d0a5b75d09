-- uses: sources/sales
SELECT id, customer_email, product_name, sale_date, typed_copies, text_copies,
       (sale_total_price::DECIMAL(18, 2) * (typed_copies + text_copies - 1))::DECIMAL(18, 2)
           AS excess_revenue
FROM (
    SELECT * EXCLUDE (source),
           count(*) FILTER (source = 'typed') AS typed_copies,
           count(*) FILTER (source = 'text') AS text_copies
    FROM sales
    GROUP BY ALL
)
WHERE typed_copies + text_copies > 1
