-- uses: sources/sales
SELECT * EXCLUDE (anywhere, in_typed, in_text),
       in_typed + in_text - anywhere AS customers_in_both,
       anywhere - in_text AS customers_typed_only,
       anywhere - in_typed AS customers_text_only
FROM (
    SELECT year(sale_date)::INTEGER AS cal_year, month(sale_date)::INTEGER AS cal_month,
           count(*) FILTER (source = 'typed') AS typed_rows,
           count(*) FILTER (source = 'text') AS text_rows,
           sum(if(source = 'typed', sale_total_price, 0))::DECIMAL(18, 2) AS typed_revenue,
           sum(if(source = 'text', sale_total_price, 0))::DECIMAL(18, 2) AS text_revenue,
           count(DISTINCT customer_email) AS anywhere,
           count(DISTINCT customer_email) FILTER (source = 'typed') AS in_typed,
           count(DISTINCT customer_email) FILTER (source = 'text') AS in_text
    FROM sales
    GROUP BY ALL
)
