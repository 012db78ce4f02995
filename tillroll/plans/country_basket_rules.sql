WITH cur AS (
  SELECT * FROM star_dim_customer QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) = 1
),
gb AS (
  SELECT c.country AS g, f.invoice_id, list_sort(list(DISTINCT p.description)) AS items
  FROM star_fact_sales f JOIN star_dim_product p ON p.product_id = f.product_id
  JOIN cur c ON c.customer_id = f.customer_id
  WHERE f.invoice_id IS NOT NULL AND p.description IS NOT NULL AND c.country IS NOT NULL
  GROUP BY c.country, f.invoice_id
),
total AS (SELECT g, count(*) AS n FROM gb GROUP BY g HAVING count(*) >= 200),
bi AS (SELECT gb.g, gb.invoice_id, unnest(gb.items) AS item FROM gb JOIN total USING (g)),
l1 AS (SELECT bi.g, [item] AS items, count(*) AS c FROM bi JOIN total t ON t.g = bi.g GROUP BY bi.g, item HAVING count(*) * 100 >= any_value(t.n)),
o1 AS (SELECT bi.g, bi.invoice_id, [bi.item] AS items FROM bi JOIN l1 ON l1.g = bi.g AND l1.items = [bi.item]),
c2 AS (SELECT o.g, o.invoice_id, list_append(o.items, bi.item) AS items FROM o1 o JOIN bi ON bi.g = o.g AND bi.invoice_id = o.invoice_id AND bi.item > o.items[1] JOIN l1 ON l1.g = bi.g AND l1.items = [bi.item]),
l2 AS (SELECT c.g, c.items, count(*) AS c FROM c2 c JOIN total t ON t.g = c.g GROUP BY c.g, c.items HAVING count(*) * 100 >= any_value(t.n)),
o2 AS (SELECT c.g, c.invoice_id, c.items FROM c2 c JOIN l2 ON l2.g = c.g AND l2.items = c.items),
c3 AS (SELECT o.g, o.invoice_id, list_append(o.items, bi.item) AS items FROM o2 o JOIN bi ON bi.g = o.g AND bi.invoice_id = o.invoice_id AND bi.item > o.items[2] JOIN l1 ON l1.g = bi.g AND l1.items = [bi.item]),
l3 AS (SELECT c.g, c.items, count(*) AS c FROM c3 c JOIN total t ON t.g = c.g GROUP BY c.g, c.items HAVING count(*) * 100 >= any_value(t.n)),
o3 AS (SELECT c.g, c.invoice_id, c.items FROM c3 c JOIN l3 ON l3.g = c.g AND l3.items = c.items),
c4 AS (SELECT o.g, o.invoice_id, list_append(o.items, bi.item) AS items FROM o3 o JOIN bi ON bi.g = o.g AND bi.invoice_id = o.invoice_id AND bi.item > o.items[3] JOIN l1 ON l1.g = bi.g AND l1.items = [bi.item]),
l4 AS (SELECT c.g, c.items, count(*) AS c FROM c4 c JOIN total t ON t.g = c.g GROUP BY c.g, c.items HAVING count(*) * 100 >= any_value(t.n)),
o4 AS (SELECT c.g, c.invoice_id, c.items FROM c4 c JOIN l4 ON l4.g = c.g AND l4.items = c.items),
c5 AS (SELECT o.g, o.invoice_id, list_append(o.items, bi.item) AS items FROM o4 o JOIN bi ON bi.g = o.g AND bi.invoice_id = o.invoice_id AND bi.item > o.items[4] JOIN l1 ON l1.g = bi.g AND l1.items = [bi.item]),
l5 AS (SELECT c.g, c.items, count(*) AS c FROM c5 c JOIN total t ON t.g = c.g GROUP BY c.g, c.items HAVING count(*) * 100 >= any_value(t.n)),
o5 AS (SELECT c.g, c.invoice_id, c.items FROM c5 c JOIN l5 ON l5.g = c.g AND l5.items = c.items),
c6 AS (SELECT o.g, o.invoice_id, list_append(o.items, bi.item) AS items FROM o5 o JOIN bi ON bi.g = o.g AND bi.invoice_id = o.invoice_id AND bi.item > o.items[5] JOIN l1 ON l1.g = bi.g AND l1.items = [bi.item]),
l6 AS (SELECT c.g, c.items, count(*) AS c FROM c6 c JOIN total t ON t.g = c.g GROUP BY c.g, c.items HAVING count(*) * 100 >= any_value(t.n)),
o6 AS (SELECT c.g, c.invoice_id, c.items FROM c6 c JOIN l6 ON l6.g = c.g AND l6.items = c.items),
c7 AS (SELECT o.g, o.invoice_id, list_append(o.items, bi.item) AS items FROM o6 o JOIN bi ON bi.g = o.g AND bi.invoice_id = o.invoice_id AND bi.item > o.items[6] JOIN l1 ON l1.g = bi.g AND l1.items = [bi.item]),
l7 AS (SELECT c.g, c.items, count(*) AS c FROM c7 c JOIN total t ON t.g = c.g GROUP BY c.g, c.items HAVING count(*) * 100 >= any_value(t.n)),
o7 AS (SELECT c.g, c.invoice_id, c.items FROM c7 c JOIN l7 ON l7.g = c.g AND l7.items = c.items),
c8 AS (SELECT o.g, o.invoice_id, list_append(o.items, bi.item) AS items FROM o7 o JOIN bi ON bi.g = o.g AND bi.invoice_id = o.invoice_id AND bi.item > o.items[7] JOIN l1 ON l1.g = bi.g AND l1.items = [bi.item]),
l8 AS (SELECT c.g, c.items, count(*) AS c FROM c8 c JOIN total t ON t.g = c.g GROUP BY c.g, c.items HAVING count(*) * 100 >= any_value(t.n)),
o8 AS (SELECT c.g, c.invoice_id, c.items FROM c8 c JOIN l8 ON l8.g = c.g AND l8.items = c.items),
sets AS (SELECT g, items, c FROM l1 UNION ALL SELECT g, items, c FROM l2 UNION ALL SELECT g, items, c FROM l3 UNION ALL SELECT g, items, c FROM l4 UNION ALL SELECT g, items, c FROM l5 UNION ALL SELECT g, items, c FROM l6 UNION ALL SELECT g, items, c FROM l7 UNION ALL SELECT g, items, c FROM l8),
splits AS (
  SELECT s.g, s.items AS all_items, s.c AS n_ac, m
  FROM sets s, range(1, CAST(pow(2, len(s.items)) AS BIGINT) - 1) t(m)
  WHERE len(s.items) >= 2
),
sides AS (
  SELECT g, list_filter(all_items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedents,
         list_filter(all_items, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS consequents, n_ac
  FROM splits
),
counted AS (
  SELECT s.g, s.antecedents, s.consequents, a.c AS n_a, c.c AS n_c, s.n_ac, t.n
  FROM sides s JOIN sets a ON a.g = s.g AND a.items = s.antecedents
  JOIN sets c ON c.g = s.g AND c.items = s.consequents JOIN total t ON t.g = s.g
)
SELECT g AS country, antecedents, consequents, n_ac / n AS support, n_ac / n_a AS confidence, n_ac * n / (n_a * n_c) AS lift
FROM counted WHERE n_ac * 2 >= n_a AND n_ac * n > n_a * n_c
