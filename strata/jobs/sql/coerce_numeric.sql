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
)
SELECT code_order_id, item_pos, (CASE WHEN regexp_full_match(trim(base_price), '[+-]?\d+([.,]\d+)?') THEN CAST(replace(trim(base_price), ',', '.') AS DOUBLE) END) AS base_price, (CASE WHEN regexp_full_match(trim(qty_ordered), '[+-]?\d+([.,]\d+)?') THEN CAST(replace(trim(qty_ordered), ',', '.') AS DOUBLE) END) AS qty_ordered,
  (CASE WHEN regexp_full_match(trim(qty_invoiced), '[+-]?\d+([.,]\d+)?') THEN CAST(replace(trim(qty_invoiced), ',', '.') AS DOUBLE) END) AS qty_invoiced, (CASE WHEN regexp_full_match(trim(qty_canceled), '[+-]?\d+([.,]\d+)?') THEN CAST(replace(trim(qty_canceled), ',', '.') AS DOUBLE) END) AS qty_canceled,
  CAST((CASE WHEN base_price IS NOT NULL AND (CASE WHEN regexp_full_match(trim(base_price), '[+-]?\d+([.,]\d+)?') THEN CAST(replace(trim(base_price), ',', '.') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN qty_ordered IS NOT NULL AND (CASE WHEN regexp_full_match(trim(qty_ordered), '[+-]?\d+([.,]\d+)?') THEN CAST(replace(trim(qty_ordered), ',', '.') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN qty_invoiced IS NOT NULL AND (CASE WHEN regexp_full_match(trim(qty_invoiced), '[+-]?\d+([.,]\d+)?') THEN CAST(replace(trim(qty_invoiced), ',', '.') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN qty_canceled IS NOT NULL AND (CASE WHEN regexp_full_match(trim(qty_canceled), '[+-]?\d+([.,]\d+)?') THEN CAST(replace(trim(qty_canceled), ',', '.') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields
FROM si
