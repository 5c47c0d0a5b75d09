-- uses: warehouse/modelled_sales
SELECT store_name, count(*) AS order_count,
       list_sort(list(sale_total_price))[(count(*) + 1) // 2]::DECIMAL(18, 2) AS median_check,
       list_sort(list(sale_total_price))[(9 * count(*) + 9) // 10]::DECIMAL(18, 2) AS p90_check,
       (sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) * 0.01)
           ::DECIMAL(18, 2) AS avg_check
FROM modelled_sales
GROUP BY store_name
