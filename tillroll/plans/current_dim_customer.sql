SELECT customer_id, country, first_purchase_date, created_at FROM star_dim_customer
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) = 1
