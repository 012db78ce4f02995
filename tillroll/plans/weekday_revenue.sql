WITH per AS (
  SELECT dayname(invoice_date) AS day_of_week, CAST(isodow(invoice_date) AS INTEGER) AS weekday_number,
         CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue, count(DISTINCT invoice_id) AS orders
  FROM star_fact_sales WHERE invoice_date IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM per
