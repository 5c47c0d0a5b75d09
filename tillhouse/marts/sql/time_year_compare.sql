-- uses: marts/time_yearly
SELECT min(cal_year) AS compare_year_low,
       max(cal_year) AS compare_year_high,
       first(revenue ORDER BY cal_year) AS revenue_year_low,
       last(revenue ORDER BY cal_year) AS revenue_year_high,
       (revenue_year_high - revenue_year_low)::DOUBLE / nullif(revenue_year_low, 0)::DOUBLE * 100
           AS revenue_change_pct
FROM time_yearly
