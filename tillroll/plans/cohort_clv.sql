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
),
params AS (SELECT 2.0 AS r, 500.0 AS alpha, 0.8 AS a, 12.0 AS b, 2.5 AS p, 10.0 AS q, 250000.0 AS g),
h AS (SELECT k, 30.0 * k AS horizon FROM range(1, 13) r(k)),
terms AS (
  SELECT s.customer_id, h.k, h.horizon, s.x, s.t_x, s."T" AS age, j,
         sum(CASE WHEN j = 0 THEN 0.0 ELSE ln(r + x + j - 1) + ln(b + x + j - 1) - ln(a + b + x + j - 2) - ln(j)
                  + ln(h.horizon / (alpha + s."T" + h.horizon)) END)
           OVER (PARTITION BY s.customer_id, h.k ORDER BY j) AS lu
  FROM summary s, params, h, range(0, 3000) n(j)
  WHERE s.x > 0
),
series AS (
  SELECT customer_id, k, any_value(horizon) AS horizon, any_value(x) AS x, any_value(t_x) AS t_x,
         any_value(age) AS age, max(lu) AS top
  FROM terms GROUP BY customer_id, k
),
logf AS (
  SELECT u.customer_id, u.k, s.horizon, s.x, s.t_x, s.age, s.top + ln(sum(exp(u.lu - s.top))) AS log_f
  FROM terms u JOIN series s ON s.customer_id = u.customer_id AND s.k = u.k
  GROUP BY u.customer_id, u.k, s.horizon, s.x, s.t_x, s.age, s.top
),
y AS (
  SELECT customer_id, k, x,
         (a + b + x - 1) / (a - 1)
         * (1 - exp((r + x) * ln(1 - horizon / (alpha + age + horizon)) + log_f))
         / (1 + CASE WHEN x > 0 THEN a / (b + x - 1) * exp((r + x) * (ln(alpha + age) - ln(alpha + t_x))) ELSE 0 END) AS y
  FROM logf, params
),
steps AS (
  SELECT y.customer_id, y.k,
         y.y - coalesce(lag(y.y) OVER (PARTITION BY y.customer_id ORDER BY y.k), 0.0) AS gained
  FROM y
),
value AS (
  SELECT st.customer_id, sum(p * (g + s.x * s.m) / (p * s.x + q - 1) * st.gained / pow(1.01, st.k)) AS clv
  FROM steps st JOIN summary s ON s.customer_id = st.customer_id, params
  GROUP BY st.customer_id
),
pred AS (
SELECT s.customer_id, CASE WHEN s.x > 0 THEN round_even(v.clv * 100, 0) / 100 ELSE 0.0 END AS predicted_clv
FROM summary s LEFT JOIN value v ON v.customer_id = s.customer_id
),
cohort AS (SELECT customer_id, date_trunc('month', min(invoice_date))::DATE AS cohort_month FROM sales GROUP BY customer_id)
SELECT c.cohort_month, count(*) AS customers, count(*) FILTER (WHERE s.x > 0) AS repeat_customers,
       sum(p.predicted_clv) AS total_predicted_clv, sum(p.predicted_clv) / count(*) AS mean_predicted_clv
FROM pred p JOIN summary s ON s.customer_id = p.customer_id JOIN cohort c ON c.customer_id = p.customer_id
GROUP BY c.cohort_month
