-- Each valid feed message once, in the staging types.
-- uses: sources/message_faults
SELECT * REPLACE (
    make_timestamp(epoch_us(sent_at)) AS sent_at,
    trim(id)::DECIMAL(38, 0) AS id,
    trim(customer_age)::DECIMAL(38, 0) AS customer_age,
    trim(product_quantity)::DECIMAL(38, 0) AS product_quantity,
    trim(sale_customer_id)::DECIMAL(38, 0) AS sale_customer_id,
    trim(sale_seller_id)::DECIMAL(38, 0) AS sale_seller_id,
    trim(sale_product_id)::DECIMAL(38, 0) AS sale_product_id,
    trim(sale_quantity)::DECIMAL(38, 0) AS sale_quantity,
    trim(product_reviews)::DECIMAL(38, 0) AS product_reviews,
    trim(product_price)::DECIMAL(38, 2) AS product_price,
    trim(sale_total_price)::DECIMAL(38, 2) AS sale_total_price,
    trim(product_weight)::DECIMAL(38, 2) AS product_weight,
    trim(product_rating)::DECIMAL(38, 2) AS product_rating,
    strptime(trim(sale_date), '%m/%d/%Y')::DATE AS sale_date,
    strptime(trim(product_release_date), '%m/%d/%Y')::DATE AS product_release_date,
    strptime(trim(product_expiry_date), '%m/%d/%Y')::DATE AS product_expiry_date,
    nullif(trim(customer_postal_code, ' '), '') AS customer_postal_code,
    nullif(trim(seller_postal_code, ' '), '') AS seller_postal_code,
    nullif(trim(store_state, ' '), '') AS store_state
)
FROM (SELECT DISTINCT * FROM shop_feed ANTI JOIN message_faults USING (message_id))
