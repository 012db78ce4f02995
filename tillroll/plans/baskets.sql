SELECT f.invoice_id, list_sort(list(DISTINCT p.description)) AS items
FROM star_fact_sales f JOIN star_dim_product p ON p.product_id = f.product_id
WHERE f.invoice_id IS NOT NULL AND p.description IS NOT NULL
GROUP BY f.invoice_id
