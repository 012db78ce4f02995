SELECT 'star_dim_customer' AS table_name, 'country' AS column_name, 100 AS declared_width,
       CAST(max(length(country)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(country) > 100) AS over_width FROM star_dim_customer
UNION ALL SELECT 'star_dim_product', 'product_id', 50, CAST(max(length(product_id)) AS INTEGER), count(*) FILTER (WHERE length(product_id) > 50) FROM star_dim_product
UNION ALL SELECT 'star_dim_product', 'description', 400, CAST(max(length(description)) AS INTEGER), count(*) FILTER (WHERE length(description) > 400) FROM star_dim_product
UNION ALL SELECT 'star_dim_product', 'category', 100, CAST(max(length(category)) AS INTEGER), count(*) FILTER (WHERE length(category) > 100) FROM star_dim_product
UNION ALL SELECT 'star_fact_sales', 'invoice_id', 50, CAST(max(length(invoice_id)) AS INTEGER), count(*) FILTER (WHERE length(invoice_id) > 50) FROM star_fact_sales
UNION ALL SELECT 'star_fact_sales', 'product_id', 50, CAST(max(length(product_id)) AS INTEGER), count(*) FILTER (WHERE length(product_id) > 50) FROM star_fact_sales
