WITH so AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_order_id
                                 ORDER BY datalog DESC, date_update DESC NULLS LAST) AS rn
    FROM order_feed WHERE code_order_id IS NOT NULL
  ) WHERE rn = 1
),
si AS (
  SELECT code_order_id, CAST(i AS INTEGER) AS item_pos,
         items[i].base_price AS base_price, items[i].item_id AS item_id, items[i].product_id AS product_id,
         items[i].qty_canceled AS qty_canceled, items[i].qty_invoiced AS qty_invoiced, items[i].qty_ordered AS qty_ordered
  FROM so, range(1, len(items) + 1) AS t(i)
  WHERE items IS NOT NULL
),
l AS (SELECT code_order_id, (CASE WHEN regexp_full_match(trim(base_price), '[+-]?\d+([.,]\d+)?') THEN CAST(replace(trim(base_price), ',', '.') AS DOUBLE) END) AS p, (CASE WHEN regexp_full_match(trim(qty_ordered), '[+-]?\d+([.,]\d+)?') THEN CAST(replace(trim(qty_ordered), ',', '.') AS DOUBLE) END) AS q FROM si)
SELECT so.code_order_id, so.val_ordered, coalesce(x.total, 0) AS items_total, so.val_ordered - coalesce(x.total, 0) AS difference,
  CAST(coalesce(x.bad, 0) AS INTEGER) AS unreadable_lines
FROM so LEFT JOIN (SELECT code_order_id, sum(p * q) FILTER (WHERE p IS NOT NULL AND q IS NOT NULL) AS total,
                          count(*) FILTER (WHERE p IS NULL OR q IS NULL) AS bad FROM l GROUP BY 1) x USING (code_order_id)
WHERE so.items IS NOT NULL
