WITH latest AS (SELECT source_file, max(loaded_at) AS latest FROM invoice_lines GROUP BY source_file),
landed AS (
  SELECT DISTINCT i.* FROM invoice_lines i JOIN latest l ON i.source_file = l.source_file AND i.loaded_at = l.latest
)
SELECT * FROM landed
