WITH cur AS (
  SELECT * FROM star_dim_customer QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) = 1
),
sales AS (SELECT f.*, c.country FROM star_fact_sales f JOIN cur c ON f.customer_id = c.customer_id),
per AS (
  SELECT country, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue, count(DISTINCT customer_id) AS customers
  FROM sales GROUP BY country
)
SELECT country, revenue, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share, customers,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
FROM per
