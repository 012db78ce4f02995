WITH cur AS (
  SELECT * FROM star_dim_customer QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) = 1
),
sales AS (SELECT f.*, c.country FROM star_fact_sales f JOIN cur c ON f.customer_id = c.customer_id),
bounds AS (
  SELECT min(invoice_date) + CAST((7 - isodow(min(invoice_date))) % 7 AS INTEGER) AS first_sunday,
         max(invoice_date) - CAST(isodow(max(invoice_date)) % 7 AS INTEGER) AS last_sunday
  FROM sales
),
sundays AS (SELECT CAST(d AS DATE) AS as_of FROM bounds, generate_series(first_sunday, last_sunday, INTERVAL 7 DAY) t(d)),
metrics AS (
  SELECT w.as_of, s.customer_id, max(s.invoice_date) AS last_purchase_date, count(DISTINCT s.invoice_id) AS frequency,
         sum(s.total_amount) AS monetary, CAST(w.as_of - max(s.invoice_date) AS INTEGER) AS recency
  FROM sundays w JOIN sales s ON s.invoice_date <= w.as_of GROUP BY w.as_of, s.customer_id
),
ranked AS (
  SELECT as_of, customer_id, count(*) OVER (PARTITION BY as_of) AS n,
         row_number() OVER (PARTITION BY as_of ORDER BY recency, customer_id) AS r_rank,
         row_number() OVER (PARTITION BY as_of ORDER BY frequency, customer_id) AS f_rank,
         row_number() OVER (PARTITION BY as_of ORDER BY monetary, customer_id) AS m_rank
  FROM metrics
),
buckets AS (
  SELECT as_of, customer_id,
         6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (r_rank - 1) / (n - 1)) AS INTEGER)) END AS r_score,
         CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (f_rank - 1) / (n - 1)) AS INTEGER)) END AS f_score,
         CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (m_rank - 1) / (n - 1)) AS INTEGER)) END AS m_score
  FROM ranked
),
scores AS (SELECT as_of, customer_id,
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
  FROM buckets)
SELECT as_of, segment, count(*) AS customers FROM scores GROUP BY ALL
