WITH rows AS (SELECT DISTINCT * FROM invoice_lines),
deliveries AS (
  SELECT source_file, count(DISTINCT loaded_at) AS deliveries, min(loaded_at) AS first_loaded_at,
         max(loaded_at) AS last_loaded_at
  FROM invoice_lines GROUP BY source_file HAVING count(DISTINCT loaded_at) >= 2
),
f AS (SELECT r.* FROM rows r JOIN deliveries d ON r.source_file = d.source_file AND r.loaded_at = d.first_loaded_at),
l AS (SELECT r.* FROM rows r JOIN deliveries d ON r.source_file = d.source_file AND r.loaded_at = d.last_loaded_at),
cmp AS (
  SELECT coalesce(f.source_file, l.source_file) AS source_file, f.source_row IS NOT NULL AS in_first,
         l.source_row IS NOT NULL AS in_last,
         f.source_row IS NULL OR l.source_row IS NULL
           OR f.invoice IS DISTINCT FROM l.invoice OR f.stockcode IS DISTINCT FROM l.stockcode
           OR f.description IS DISTINCT FROM l.description OR f.quantity IS DISTINCT FROM l.quantity
           OR f.invoicedate IS DISTINCT FROM l.invoicedate OR f.price IS DISTINCT FROM l.price
           OR f.customer_id IS DISTINCT FROM l.customer_id OR f.country IS DISTINCT FROM l.country AS changed
  FROM f FULL JOIN l ON f.source_file = l.source_file AND f.source_row = l.source_row
)
SELECT d.source_file, d.deliveries, d.first_loaded_at, d.last_loaded_at,
       count(*) FILTER (WHERE in_first) AS first_rows, count(*) FILTER (WHERE in_last) AS last_rows,
       count(*) FILTER (WHERE changed) AS changed_rows
FROM deliveries d JOIN cmp c ON c.source_file = d.source_file
GROUP BY ALL
