-- The margin keeps a rating that equals the mean high in spite of floating-point error.
-- uses: marts/product_totals
SELECT product_name, avg_rating, total_quantity AS total_units_sold,
       format('{}_rating_{}_volume',
              if(avg_rating + 1e-12 >= avg(avg_rating) OVER (), 'high', 'low'),
              if(total_quantity * count(*) OVER () >= sum(total_quantity) OVER (), 'high', 'low'))
           AS rating_popularity_bucket
FROM product_totals
