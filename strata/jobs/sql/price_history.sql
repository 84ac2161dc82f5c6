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
l AS (SELECT (CASE WHEN regexp_full_match(trim(si.product_id), '[+-]?\d+') THEN TRY_CAST(trim(si.product_id) AS BIGINT) END) AS product_id, (CASE WHEN regexp_full_match(trim(si.base_price), '[+-]?\d+([.,]\d+)?') THEN CAST(replace(trim(si.base_price), ',', '.') AS DOUBLE) END) AS price, (CASE WHEN regexp_full_match(so.date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(so.date_create, '%Y-%m-%d %H:%M:%S') END) AS t,
             substr(so.date_create, 1, 7) AS month, si.code_order_id, si.item_pos
      FROM si JOIN so USING (code_order_id))
SELECT product_id, month, count(*) AS lines, min(price) AS min_price, max(price) AS max_price,
  arg_max(price, (t, code_order_id, item_pos)) AS last_price
FROM l WHERE product_id IS NOT NULL AND price IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
