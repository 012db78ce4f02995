WITH cur AS (
  SELECT * FROM star_dim_customer QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) = 1
),
sales AS (SELECT f.*, c.country FROM star_fact_sales f JOIN cur c ON f.customer_id = c.customer_id),
monthly AS (
  SELECT customer_id, date_trunc('month', invoice_date)::DATE AS month, any_value(country) AS country,
         sum(total_amount) AS revenue
  FROM sales GROUP BY customer_id, date_trunc('month', invoice_date)
),
cm AS (
  SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM monthly
),
cells AS (
  SELECT *, CAST(12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month) + 1 AS INTEGER) AS cohort_index
  FROM cm
)
SELECT cohort_month, cohort_index, count(*) AS active_customers, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS revenue_per_active
FROM cells GROUP BY cohort_month, cohort_index
