SELECT invoice_id, customer_id, product_id, invoice_date, quantity, unit_price, total_amount,
       count(*) AS copies, min(sale_id) AS first_sale_id
FROM star_fact_sales GROUP BY ALL HAVING count(*) >= 2
