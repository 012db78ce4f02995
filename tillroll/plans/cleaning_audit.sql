WITH latest AS (SELECT source_file, max(loaded_at) AS latest FROM invoice_lines GROUP BY source_file),
landed AS (
  SELECT DISTINCT i.* FROM invoice_lines i JOIN latest l ON i.source_file = l.source_file AND i.loaded_at = l.latest
),
classified AS (SELECT CASE
    WHEN NOT coalesce(regexp_full_match(customer_id, '-?[0-9]+(\.[0-9]+)?'), false) THEN 'no_customer'
    WHEN coalesce(starts_with(invoice, 'C'), false) THEN 'cancelled'
    WHEN NOT coalesce(regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_quantity'
    WHEN NOT coalesce(regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_price'
    WHEN CAST(quantity AS DOUBLE) <= 0 THEN 'non_positive_quantity'
    WHEN CAST(price AS DOUBLE) <= 0 THEN 'non_positive_price'
  END AS reason FROM landed)
SELECT count(*) AS rows_in, count(*) FILTER (WHERE reason IS NULL) AS rows_out,
       (count(*) - count(*) FILTER (WHERE reason IS NULL)) / count(*) AS removed_share,
       count(*) FILTER (WHERE reason = 'no_customer') AS no_customer,
       count(*) FILTER (WHERE reason = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE reason = 'bad_quantity') AS bad_quantity,
       count(*) FILTER (WHERE reason = 'bad_price') AS bad_price,
       count(*) FILTER (WHERE reason = 'non_positive_quantity') AS non_positive_quantity,
       count(*) FILTER (WHERE reason = 'non_positive_price') AS non_positive_price
FROM classified
