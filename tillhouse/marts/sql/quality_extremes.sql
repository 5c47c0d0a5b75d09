-- Means are compared as whole numbers with 24 decimals.
-- uses: marts/product_totals
SELECT product_name, product_category,
       if(mean = max(mean) OVER (), 'highest_avg_rating', 'lowest_avg_rating') AS extreme_kind,
       avg_rating
FROM (
    SELECT *, rating_hundredths * 10_000_000_000_000_000_000_000 // order_count AS mean
    FROM product_totals
)
QUALIFY mean IN (min(mean) OVER (), max(mean) OVER ())
