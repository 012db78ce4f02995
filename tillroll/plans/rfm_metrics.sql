WITH cur AS (
  SELECT * FROM star_dim_customer QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) = 1
),
sales AS (SELECT f.*, c.country FROM star_fact_sales f JOIN cur c ON f.customer_id = c.customer_id),
metrics AS (
  SELECT customer_id, max(invoice_date) AS last_purchase_date, count(DISTINCT invoice_id) AS frequency,
         CAST(sum(total_amount) AS DECIMAL(28,2)) AS monetary, any_value(country) AS country,
         CAST(DATE '2011-12-31' - max(invoice_date) AS INTEGER) AS recency
  FROM sales GROUP BY customer_id
)
SELECT * FROM metrics
