WITH per AS (
  SELECT CAST(month(invoice_date) AS INTEGER) AS month, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue
  FROM star_fact_sales WHERE invoice_date IS NOT NULL GROUP BY ALL
)
SELECT month, revenue, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
FROM per
