SELECT 'customer_id' AS fk_column,
       count(*) FILTER (WHERE f.customer_id IS NOT NULL AND f.customer_id NOT IN (SELECT customer_id FROM star_dim_customer WHERE customer_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT f.customer_id) FILTER (WHERE f.customer_id NOT IN (SELECT customer_id FROM star_dim_customer WHERE customer_id IS NOT NULL)) AS orphan_values,
       count(*) FILTER (WHERE f.customer_id IS NULL) AS null_rows
FROM star_fact_sales f
UNION ALL
SELECT 'product_id',
       count(*) FILTER (WHERE f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT product_id FROM star_dim_product WHERE product_id IS NOT NULL)),
       count(DISTINCT f.product_id) FILTER (WHERE f.product_id NOT IN (SELECT product_id FROM star_dim_product WHERE product_id IS NOT NULL)),
       count(*) FILTER (WHERE f.product_id IS NULL)
FROM star_fact_sales f
