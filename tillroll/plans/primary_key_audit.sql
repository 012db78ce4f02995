WITH k AS (
  SELECT 'star_fact_sales' AS table_name, 'sale_id' AS key_column, CAST(sale_id AS VARCHAR) AS k FROM star_fact_sales
  UNION ALL SELECT 'star_dim_customer', 'customer_id', CAST(customer_id AS VARCHAR) FROM star_dim_customer
  UNION ALL SELECT 'star_dim_product', 'product_id', product_id FROM star_dim_product
),
per_key AS (SELECT table_name, key_column, k, count(*) AS n FROM k GROUP BY ALL)
SELECT table_name, key_column, sum(n) AS rows, count(k) AS distinct_keys,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicated_keys,
       sum(n) - count(k) - coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS excess_rows,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0) = 0 AND sum(n) - count(k) - coalesce(sum(n) FILTER (WHERE k IS NULL), 0) = 0 AS ok
FROM per_key GROUP BY table_name, key_column
