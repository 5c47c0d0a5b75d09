-- uses: marts/product_totals
SELECT product_name, revenue, revenue_rank,
       so_far::DOUBLE / nullif(total, 0)::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - revenue) * 5 < total * 4 THEN 'A'
            WHEN (so_far - revenue) * 20 < total * 19 THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM (
    SELECT *, rank() OVER best_first AS revenue_rank, sum(revenue) OVER best_first AS so_far,
           sum(revenue) OVER () AS total
    FROM product_totals
    WINDOW best_first AS (ORDER BY revenue DESC, product_name)
)
