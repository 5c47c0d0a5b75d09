-- uses: analytics/category_months
WITH calendar AS (
    SELECT product_category, unnest(generate_series(earliest, latest, INTERVAL 1 MONTH)) AS month
    FROM (
        SELECT DISTINCT product_category,
                        min(month) OVER () AS earliest, max(month) OVER () AS latest
        FROM category_months
    )
), filled AS (
    SELECT product_category, month, coalesce(revenue, 0) AS amount,
           avg(amount) OVER (PARTITION BY product_category) AS mean_month
    FROM calendar LEFT JOIN category_months USING (product_category, month)
)
SELECT product_category, month(month)::INTEGER AS cal_month, count(*)::INTEGER AS month_count,
       avg(amount) AS avg_revenue,
       avg(amount) / nullif(any_value(mean_month), 0) AS seasonal_index
FROM filled
GROUP BY ALL
