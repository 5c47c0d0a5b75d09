-- uses: sources/sales
SELECT source, finding,
       count(*) FILTER (is_shown) AS order_count,
       coalesce(sum(total) FILTER (is_shown), 0)::DECIMAL(18, 2) AS revenue,
       100 * order_count / count(*) AS order_share_pct
FROM (
    SELECT source, sale_total_price AS total,
           abs(total) > abs(product_price * sale_quantity) AS charged_above_list_price,
           abs(total) < abs(product_price * sale_quantity) AS charged_below_list_price,
           total = 0 AND sale_quantity > 0 AS given_away,
           total * sale_quantity < 0 AS quantity_and_total_differ_in_sign,
           product_release_date > sale_date AS sold_before_release,
           product_expiry_date < sale_date AND sale_quantity > 0 AS sold_after_expiry,
           product_rating < 1 OR product_rating > 5 AS rating_out_of_range,
           '' IN (trim(customer_email, ' '), trim(seller_email, ' '), trim(product_name, ' '),
                  trim(store_name, ' '), trim(supplier_name, ' ')) AS blank_natural_key
    FROM sales
) UNPIVOT (is_shown FOR finding IN (COLUMNS(* EXCLUDE (source, total))))
GROUP BY source, finding
