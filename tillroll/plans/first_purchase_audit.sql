WITH cur AS (
  SELECT * FROM star_dim_customer QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) = 1
),
earliest AS (SELECT customer_id, min(invoice_date) AS earliest_sale FROM star_fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT e.customer_id, c.first_purchase_date, e.earliest_sale,
       CAST(c.first_purchase_date - e.earliest_sale AS INTEGER) AS days_off
FROM earliest e JOIN cur c ON c.customer_id = e.customer_id
WHERE c.first_purchase_date IS NULL OR c.first_purchase_date <> e.earliest_sale
