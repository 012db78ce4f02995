WITH cur AS (
  SELECT * FROM star_dim_customer QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) = 1
),
sales AS (SELECT f.*, c.country FROM star_fact_sales f JOIN cur c ON f.customer_id = c.customer_id)
SELECT country, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_id) AS orders,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(total_amount) AS DOUBLE) / count(DISTINCT customer_id) AS revenue_per_customer,
       CASE WHEN count(DISTINCT invoice_id) > 0 THEN CAST(sum(total_amount) AS DOUBLE) / count(DISTINCT invoice_id) END AS average_order_value
FROM sales GROUP BY country
