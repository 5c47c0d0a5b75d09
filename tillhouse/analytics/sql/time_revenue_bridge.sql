-- uses: warehouse/modelled_sales
WITH years AS (
    SELECT product_category, product_name, year(sale_date)::INTEGER AS cal_year,
           sum(cents) AS cents, sum(sale_quantity)::HUGEINT AS units
    FROM modelled_sales
    GROUP BY ALL
), compared AS (
    SELECT product_category, cal_year, later.cents, earlier.cents AS prev_cents,
           earlier.cents * (later.units - earlier.units) AS scaled,
           if(earlier.units > 0,
              sign(scaled) * ((2 * abs(scaled) + earlier.units) // (2 * earlier.units)),
              later.cents - earlier.cents) AS volume_cents
    FROM years later
    FULL JOIN (SELECT * REPLACE (cal_year + 1 AS cal_year) FROM years) earlier
    USING (product_category, product_name, cal_year)
)
SELECT product_category, cal_year,
       (coalesce(COLUMNS(* EXCLUDE (product_category, cal_year)), 0) * 0.01)::DECIMAL(18, 2)
FROM (
    SELECT product_category, cal_year,
           sum(prev_cents) AS prev_year_revenue,
           sum(volume_cents) AS volume_effect,
           sum(cents - prev_cents - volume_cents) AS price_effect,
           sum(cents) FILTER (prev_cents IS NULL) AS new_products,
           -sum(prev_cents) FILTER (cents IS NULL) AS dropped_products,
           sum(cents) AS revenue
    FROM compared
    WHERE cal_year > (SELECT min(cal_year) FROM years)
          AND cal_year <= (SELECT max(cal_year) FROM years)
    GROUP BY ALL
)
