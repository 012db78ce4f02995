WITH cur AS (
  SELECT * FROM star_dim_customer QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) = 1
),
sales AS (SELECT f.*, c.country FROM star_fact_sales f JOIN cur c ON f.customer_id = c.customer_id),
metrics AS (
  SELECT customer_id, max(invoice_date) AS last_purchase_date, count(DISTINCT invoice_id) AS frequency,
         CAST(sum(total_amount) AS DECIMAL(28,2)) AS monetary, any_value(country) AS country,
         CAST(DATE '2011-12-31' - max(invoice_date) AS INTEGER) AS recency
  FROM sales GROUP BY customer_id
),
ranked AS (
  SELECT customer_id, count(*) OVER () AS n,
         row_number() OVER (ORDER BY recency, customer_id) AS r_rank,
         row_number() OVER (ORDER BY frequency, customer_id) AS f_rank,
         row_number() OVER (ORDER BY monetary, customer_id) AS m_rank
  FROM metrics
),
buckets AS (
  SELECT customer_id,
         6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (r_rank - 1) / (n - 1)) AS INTEGER)) END AS r_score,
         CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (f_rank - 1) / (n - 1)) AS INTEGER)) END AS f_score,
         CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (m_rank - 1) / (n - 1)) AS INTEGER)) END AS m_score
  FROM ranked
),
scores AS (
  SELECT customer_id, CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score,
         CAST(m_score AS INTEGER) AS m_score,
  CASE
    WHEN r_score = 5 AND f_score = 5 AND m_score = 5 THEN 'Champions'
    WHEN r_score = 5 AND f_score >= 4 AND m_score >= 4 THEN 'Loyal Customers'
    WHEN r_score >= 4 AND f_score = 5 AND m_score = 5 THEN 'Potential Loyalist'
    WHEN r_score = 1 AND f_score = 1 AND m_score = 1 THEN 'Lost'
    WHEN r_score = 1 AND f_score >= 4 AND m_score >= 4 THEN 'Can''t Lose Them'
    WHEN r_score >= 4 AND f_score = 1 AND m_score = 1 THEN 'Recent Users'
    WHEN r_score >= 4 AND f_score >= 3 AND m_score >= 3 THEN 'Promising'
    WHEN r_score = 2 AND f_score >= 3 AND m_score >= 3 THEN 'Needs Attention'
    WHEN r_score >= 3 AND f_score = 2 AND m_score = 2 THEN 'About To Sleep'
    WHEN r_score >= 3 AND f_score >= 2 AND m_score >= 2 THEN 'Hibernating'
    ELSE 'Price Sensitive'
  END AS segment
  FROM buckets
)
SELECT s.segment, date_trunc('month', x.invoice_date)::DATE AS month, CAST(sum(x.total_amount) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT x.customer_id) AS active_customers, count(DISTINCT x.invoice_id) AS invoices
FROM sales x JOIN scores s ON s.customer_id = x.customer_id GROUP BY ALL
