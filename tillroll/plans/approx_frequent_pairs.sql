WITH b AS (
  SELECT f.invoice_id, list_sort(list(DISTINCT p.description)) AS items
  FROM star_fact_sales f JOIN star_dim_product p ON p.product_id = f.product_id
  WHERE f.invoice_id IS NOT NULL AND p.description IS NOT NULL
  GROUP BY f.invoice_id
),
total AS (SELECT count(*) AS n FROM b),
bi AS (SELECT invoice_id, unnest(items) AS item FROM b),
l1 AS (SELECT [item] AS items, count(*) AS c FROM bi GROUP BY item HAVING count(*) * 100 >= 1 * (SELECT n FROM total)),
o1 AS (SELECT bi.invoice_id, [bi.item] AS items FROM bi JOIN l1 ON l1.items = [bi.item]),
c2 AS (SELECT o.invoice_id, list_append(o.items, bi.item) AS items FROM o1 o JOIN bi ON bi.invoice_id = o.invoice_id AND bi.item > o.items[1] JOIN l1 ON l1.items = [bi.item]),
l2 AS (SELECT items, count(*) AS c FROM c2 GROUP BY items HAVING count(*) * 100 >= 1 * (SELECT n FROM total)),
o2 AS (SELECT c.invoice_id, c.items FROM c2 c JOIN l2 ON l2.items = c.items),
c3 AS (SELECT o.invoice_id, list_append(o.items, bi.item) AS items FROM o2 o JOIN bi ON bi.invoice_id = o.invoice_id AND bi.item > o.items[2] JOIN l1 ON l1.items = [bi.item]),
l3 AS (SELECT items, count(*) AS c FROM c3 GROUP BY items HAVING count(*) * 100 >= 1 * (SELECT n FROM total)),
o3 AS (SELECT c.invoice_id, c.items FROM c3 c JOIN l3 ON l3.items = c.items),
c4 AS (SELECT o.invoice_id, list_append(o.items, bi.item) AS items FROM o3 o JOIN bi ON bi.invoice_id = o.invoice_id AND bi.item > o.items[3] JOIN l1 ON l1.items = [bi.item]),
l4 AS (SELECT items, count(*) AS c FROM c4 GROUP BY items HAVING count(*) * 100 >= 1 * (SELECT n FROM total)),
o4 AS (SELECT c.invoice_id, c.items FROM c4 c JOIN l4 ON l4.items = c.items),
c5 AS (SELECT o.invoice_id, list_append(o.items, bi.item) AS items FROM o4 o JOIN bi ON bi.invoice_id = o.invoice_id AND bi.item > o.items[4] JOIN l1 ON l1.items = [bi.item]),
l5 AS (SELECT items, count(*) AS c FROM c5 GROUP BY items HAVING count(*) * 100 >= 1 * (SELECT n FROM total)),
o5 AS (SELECT c.invoice_id, c.items FROM c5 c JOIN l5 ON l5.items = c.items),
c6 AS (SELECT o.invoice_id, list_append(o.items, bi.item) AS items FROM o5 o JOIN bi ON bi.invoice_id = o.invoice_id AND bi.item > o.items[5] JOIN l1 ON l1.items = [bi.item]),
l6 AS (SELECT items, count(*) AS c FROM c6 GROUP BY items HAVING count(*) * 100 >= 1 * (SELECT n FROM total)),
o6 AS (SELECT c.invoice_id, c.items FROM c6 c JOIN l6 ON l6.items = c.items),
c7 AS (SELECT o.invoice_id, list_append(o.items, bi.item) AS items FROM o6 o JOIN bi ON bi.invoice_id = o.invoice_id AND bi.item > o.items[6] JOIN l1 ON l1.items = [bi.item]),
l7 AS (SELECT items, count(*) AS c FROM c7 GROUP BY items HAVING count(*) * 100 >= 1 * (SELECT n FROM total)),
o7 AS (SELECT c.invoice_id, c.items FROM c7 c JOIN l7 ON l7.items = c.items),
c8 AS (SELECT o.invoice_id, list_append(o.items, bi.item) AS items FROM o7 o JOIN bi ON bi.invoice_id = o.invoice_id AND bi.item > o.items[7] JOIN l1 ON l1.items = [bi.item]),
l8 AS (SELECT items, count(*) AS c FROM c8 GROUP BY items HAVING count(*) * 100 >= 1 * (SELECT n FROM total)),
o8 AS (SELECT c.invoice_id, c.items FROM c8 c JOIN l8 ON l8.items = c.items),
sets AS (SELECT items, c FROM l1 UNION ALL SELECT items, c FROM l2 UNION ALL SELECT items, c FROM l3 UNION ALL SELECT items, c FROM l4 UNION ALL SELECT items, c FROM l5 UNION ALL SELECT items, c FROM l6 UNION ALL SELECT items, c FROM l7 UNION ALL SELECT items, c FROM l8)
SELECT items[1] AS item_a, items[2] AS item_b, CAST(c AS BIGINT) AS basket_count, c / n AS support
FROM l2, total
