WITH latest AS (SELECT source_file, max(loaded_at) AS latest FROM invoice_lines GROUP BY source_file),
landed AS (
  SELECT DISTINCT i.* FROM invoice_lines i JOIN latest l ON i.source_file = l.source_file AND i.loaded_at = l.latest
),
classified AS (SELECT *,
  CASE
    WHEN NOT coalesce(regexp_full_match(customer_id, '-?[0-9]+(\.[0-9]+)?'), false) THEN 'no_customer'
    WHEN coalesce(starts_with(invoice, 'C'), false) THEN 'cancelled'
    WHEN NOT coalesce(regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_quantity'
    WHEN NOT coalesce(regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_price'
    WHEN CAST(quantity AS DOUBLE) <= 0 THEN 'non_positive_quantity'
    WHEN CAST(price AS DOUBLE) <= 0 THEN 'non_positive_price'
  END AS reason FROM landed),
typed AS (
  SELECT source_file, source_row, loaded_at, invoice, stockcode, description,
         CAST(quantity AS DOUBLE) AS quantity, invoicedate, CAST(price AS DOUBLE) AS price,
         CAST(trunc(CAST(customer_id AS DECIMAL(38,6))) AS BIGINT) AS customer_id, country,
         CAST(quantity AS DOUBLE) * CAST(price AS DOUBLE) AS total_amount, CAST(invoicedate AS DATE) AS date_only,
         quantity AS quantity_text, price AS price_text
  FROM classified WHERE reason IS NULL
)
SELECT customer_id, list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS countries,
       count(*) AS lines,
       arg_min(country, (loaded_at, source_file, source_row)) FILTER (WHERE country IS NOT NULL) AS kept_country
FROM typed GROUP BY customer_id HAVING count(DISTINCT country) >= 2
