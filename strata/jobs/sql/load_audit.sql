WITH f AS (SELECT code_order_id, min(datalog) AS first FROM order_feed WHERE code_order_id IS NOT NULL GROUP BY 1),
p AS (SELECT DISTINCT datalog, code_order_id FROM order_feed WHERE code_order_id IS NOT NULL),
o AS (SELECT p.datalog, count(*) AS orders, count(*) FILTER (WHERE p.datalog = f.first) AS new_orders FROM p JOIN f USING (code_order_id) GROUP BY 1)
SELECT l.datalog, count(*) AS rows, coalesce(any_value(o.orders), 0) AS orders, coalesce(any_value(o.new_orders), 0) AS new_orders,
  coalesce(any_value(o.orders), 0) - coalesce(any_value(o.new_orders), 0) AS updated_orders,
  count(*) FILTER (WHERE l.code_order_id IS NULL) AS null_keys, count(DISTINCT l.source_file) AS files
FROM order_feed l LEFT JOIN o ON o.datalog = l.datalog GROUP BY l.datalog
