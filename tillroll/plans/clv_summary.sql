WITH cur AS (
  SELECT * FROM star_dim_customer QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) = 1
),
sales AS (SELECT f.*, c.country FROM star_fact_sales f JOIN cur c ON f.customer_id = c.customer_id),
daily AS (
  SELECT customer_id, invoice_date, sum(total_amount) AS spend FROM sales
  WHERE invoice_date <= DATE '2011-12-31' GROUP BY ALL
),
summary AS (
  SELECT customer_id, CAST(count(*) - 1 AS BIGINT) AS x,
         CAST(max(invoice_date) - min(invoice_date) AS INTEGER) AS t_x,
         CAST(DATE '2011-12-31' - min(invoice_date) AS INTEGER) AS "T",
         CASE WHEN count(*) > 1 THEN CAST(sum(spend) - arg_min(spend, invoice_date) AS DOUBLE) / (count(*) - 1) ELSE 0.0 END AS m
  FROM daily GROUP BY customer_id
)
SELECT * FROM summary
