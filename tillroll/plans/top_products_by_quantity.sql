WITH per AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue
  FROM star_fact_sales GROUP BY product_id
),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY quantity DESC, product_id) AS INTEGER) AS rank FROM per)
SELECT t.rank, t.product_id, p.description, t.quantity, t.revenue
FROM top t LEFT JOIN star_dim_product p ON p.product_id = t.product_id WHERE t.rank <= 5
