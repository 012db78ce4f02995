SELECT 'star_fact_sales' AS table_name, 'sale_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sale_id IS NULL) AS null_count, true AS required, true AND count(*) FILTER (WHERE sale_id IS NULL) > 0 AS violation FROM star_fact_sales
UNION ALL SELECT 'star_fact_sales' AS table_name, 'invoice_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE invoice_id IS NULL) AS null_count, true AS required, true AND count(*) FILTER (WHERE invoice_id IS NULL) > 0 AS violation FROM star_fact_sales
UNION ALL SELECT 'star_fact_sales' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, false AS required, false AND count(*) FILTER (WHERE customer_id IS NULL) > 0 AS violation FROM star_fact_sales
UNION ALL SELECT 'star_fact_sales' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS null_count, false AS required, false AND count(*) FILTER (WHERE product_id IS NULL) > 0 AS violation FROM star_fact_sales
UNION ALL SELECT 'star_fact_sales' AS table_name, 'invoice_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE invoice_date IS NULL) AS null_count, false AS required, false AND count(*) FILTER (WHERE invoice_date IS NULL) > 0 AS violation FROM star_fact_sales
UNION ALL SELECT 'star_fact_sales' AS table_name, 'quantity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE quantity IS NULL) AS null_count, false AS required, false AND count(*) FILTER (WHERE quantity IS NULL) > 0 AS violation FROM star_fact_sales
UNION ALL SELECT 'star_fact_sales' AS table_name, 'unit_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE unit_price IS NULL) AS null_count, false AS required, false AND count(*) FILTER (WHERE unit_price IS NULL) > 0 AS violation FROM star_fact_sales
UNION ALL SELECT 'star_fact_sales' AS table_name, 'total_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_amount IS NULL) AS null_count, false AS required, false AND count(*) FILTER (WHERE total_amount IS NULL) > 0 AS violation FROM star_fact_sales
UNION ALL SELECT 'star_dim_customer' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, true AS required, true AND count(*) FILTER (WHERE customer_id IS NULL) > 0 AS violation FROM star_dim_customer
UNION ALL SELECT 'star_dim_customer' AS table_name, 'country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE country IS NULL) AS null_count, false AS required, false AND count(*) FILTER (WHERE country IS NULL) > 0 AS violation FROM star_dim_customer
UNION ALL SELECT 'star_dim_customer' AS table_name, 'first_purchase_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE first_purchase_date IS NULL) AS null_count, false AS required, false AND count(*) FILTER (WHERE first_purchase_date IS NULL) > 0 AS violation FROM star_dim_customer
UNION ALL SELECT 'star_dim_customer' AS table_name, 'created_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE created_at IS NULL) AS null_count, false AS required, false AND count(*) FILTER (WHERE created_at IS NULL) > 0 AS violation FROM star_dim_customer
UNION ALL SELECT 'star_dim_product' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS null_count, true AS required, true AND count(*) FILTER (WHERE product_id IS NULL) > 0 AS violation FROM star_dim_product
UNION ALL SELECT 'star_dim_product' AS table_name, 'description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE description IS NULL) AS null_count, false AS required, false AND count(*) FILTER (WHERE description IS NULL) > 0 AS violation FROM star_dim_product
UNION ALL SELECT 'star_dim_product' AS table_name, 'category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE category IS NULL) AS null_count, false AS required, false AND count(*) FILTER (WHERE category IS NULL) > 0 AS violation FROM star_dim_product
UNION ALL SELECT 'star_dim_product' AS table_name, 'created_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE created_at IS NULL) AS null_count, false AS required, false AND count(*) FILTER (WHERE created_at IS NULL) > 0 AS violation FROM star_dim_product
