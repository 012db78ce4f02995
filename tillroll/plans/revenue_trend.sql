WITH per AS (
  SELECT date_trunc('month', invoice_date)::DATE AS period_start, sum(total_amount) AS revenue,
         count(DISTINCT invoice_id) AS orders, count(*) AS lines
  FROM star_fact_sales GROUP BY ALL
),
spine AS (SELECT CAST(d AS DATE) AS period_start FROM (SELECT min(period_start) lo, max(period_start) hi FROM per),
          generate_series(lo, hi, INTERVAL 1 MONTH) t(d))
SELECT s.period_start, CAST(coalesce(p.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(p.orders, 0) AS BIGINT) AS orders, CAST(coalesce(p.lines, 0) AS BIGINT) AS lines
FROM spine s LEFT JOIN per p ON p.period_start = s.period_start
