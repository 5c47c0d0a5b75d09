-- uses: sources/sales
WITH days AS (
    SELECT store_name, sale_date, sum(sale_total_price)::DECIMAL(18, 2) AS revenue,
           count(*) AS order_count
    FROM sales GROUP BY ALL
)
SELECT today.*,
       (sum(earlier.revenue) FILTER (today.sale_date - earlier.sale_date < 28))::DECIMAL(18, 2)
           AS revenue_28d,
       (sum(earlier.revenue) FILTER (year(today.sale_date) = year(earlier.sale_date)))
           ::DECIMAL(18, 2) AS revenue_ytd
FROM days today
JOIN days earlier ON earlier.store_name = today.store_name AND earlier.sale_date <= today.sale_date
GROUP BY ALL
