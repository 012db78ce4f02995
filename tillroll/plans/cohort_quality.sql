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
),
active AS (SELECT cohort_month, cohort_index, count(*) AS active_customers FROM cells GROUP BY ALL),
sizes AS (SELECT cohort_month, active_customers AS cohort_size FROM active WHERE cohort_index = 1),
last AS (SELECT max(month) AS last_month FROM cells),
grid AS (
  SELECT s.cohort_month, s.cohort_size, CAST(i AS INTEGER) AS cohort_index
  FROM sizes s, last, range(1, CAST(12 * (year(last_month) - year(s.cohort_month)) + month(last_month) - month(s.cohort_month) + 2 AS BIGINT)) t(i)
),
retention AS (
  SELECT g.cohort_month, g.cohort_index, CAST(g.cohort_size AS BIGINT) AS cohort_size,
         CAST(coalesce(a.active_customers, 0) AS BIGINT) AS active_customers,
         coalesce(a.active_customers, 0) / g.cohort_size AS retention
  FROM grid g LEFT JOIN active a ON a.cohort_month = g.cohort_month AND a.cohort_index = g.cohort_index
),
per AS (
  SELECT cohort_month, max(cohort_size) AS cohort_size,
         CAST(count(*) FILTER (WHERE cohort_index BETWEEN 2 AND 12) AS INTEGER) AS observed_indexes,
         sum(active_customers) FILTER (WHERE cohort_index BETWEEN 2 AND 12)
           / (count(*) FILTER (WHERE cohort_index BETWEEN 2 AND 12) * max(cohort_size)) AS mean_retention
  FROM retention GROUP BY cohort_month
)
SELECT *, CASE WHEN mean_retention IS NOT NULL THEN CAST(rank() OVER (ORDER BY mean_retention DESC NULLS LAST) AS INTEGER) END AS rank
FROM per
