-- uses: warehouse/modelled_sales
SELECT *,
       units_returned / nullif(units_sold, 0) AS return_rate,
       sum(units_returned) OVER category / nullif(sum(units_sold) OVER category, 0)
           AS category_return_rate
FROM (
    SELECT product_name, product_category,
           coalesce(sum(sale_quantity) FILTER (sale_quantity > 0), 0)::BIGINT AS units_sold,
           coalesce(-sum(sale_quantity) FILTER (sale_quantity < 0), 0)::BIGINT AS units_returned,
           coalesce(-sum(sale_total_price) FILTER (sale_quantity < 0), 0)::DECIMAL(18, 2) AS refunds
    FROM modelled_sales
    GROUP BY ALL
)
WINDOW category AS (PARTITION BY product_category)
