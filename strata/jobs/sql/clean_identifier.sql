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
SELECT code_order_id, item_pos, product_id, (CASE WHEN regexp_full_match(trim(regexp_replace(product_id, '\p{L}', '', 'g')), '[+-]?\d+(\.0+)?') THEN TRY_CAST(TRY_CAST(trim(regexp_replace(product_id, '\p{L}', '', 'g')) AS DECIMAL(38,0)) AS BIGINT) END) AS cleaned_id,
  regexp_replace(product_id, '\p{L}', '', 'g') <> product_id AS flagged
FROM si WHERE product_id IS NOT NULL
