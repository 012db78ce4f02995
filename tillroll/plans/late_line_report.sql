WITH latest AS (SELECT source_file, max(loaded_at) AS latest FROM invoice_lines GROUP BY source_file),
landed AS (
  SELECT DISTINCT i.* FROM invoice_lines i JOIN latest l ON i.source_file = l.source_file AND i.loaded_at = l.latest
)
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - CAST(invoicedate AS DATE) > 7) AS late_lines,
       CAST(max(CAST(loaded_at AS DATE) - CAST(invoicedate AS DATE))
            FILTER (WHERE CAST(loaded_at AS DATE) - CAST(invoicedate AS DATE) > 7) AS INTEGER) AS max_days_late
FROM landed GROUP BY source_file
