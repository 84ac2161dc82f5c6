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
hdr AS (SELECT file_name, string_split(line, '¢') AS h FROM product_lines WHERE line_no = 1),
acc AS (
  SELECT p.file_name, p.line_no, string_split(p.line, '¢') AS f, hdr.h
  FROM product_lines p JOIN hdr ON p.file_name = hdr.file_name
  WHERE p.line_no > 1 AND NOT regexp_full_match(p.line, '\s*')
    AND len(string_split(p.line, '¢')) = len(hdr.h)
),
bp AS (
  SELECT file_name AS source_file, line_no,
    (CASE WHEN regexp_full_match(trim(f[list_position(h, 'code_product_id')]), '[+-]?\d+') THEN TRY_CAST(trim(f[list_position(h, 'code_product_id')]) AS BIGINT) END) AS code_product_id,
    nullif(f[list_position(h, 'product_name')], '') AS product_name,
    nullif(f[list_position(h, 'brand')], '') AS brand,
    nullif(f[list_position(h, 'product_size')], '') AS product_size,
    nullif(f[list_position(h, 'list_price')], '') AS list_price
  FROM acc
),
sp AS (
  SELECT code_product_id, product_name, brand, replace(product_size, ',', '.') AS product_size, list_price,
         '2025' AS year_partition, '01' AS month_partition, '01' AS day_partition,
         coalesce(CAST(CASE WHEN contains(lower(replace(product_size, ',', '.')), 'kg') THEN (CASE WHEN regexp_full_match(trim(replace(lower(replace(product_size, ',', '.')), 'kg', '')), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(replace(lower(replace(product_size, ',', '.')), 'kg', '')) AS DECIMAL(38,10)) END) * 1000 WHEN contains(replace(product_size, ',', '.'), 'mg') THEN (CASE WHEN regexp_full_match(trim(replace(replace(product_size, ',', '.'), 'mg', '')), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(replace(replace(product_size, ',', '.'), 'mg', '')) AS DECIMAL(38,10)) END) / 1000 WHEN contains(replace(product_size, ',', '.'), 'caps') THEN (CASE WHEN regexp_full_match(trim(replace(replace(replace(product_size, ',', '.'), 'caps', ''), 'g', '')), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(replace(replace(replace(product_size, ',', '.'), 'caps', ''), 'g', '')) AS DECIMAL(38,10)) END) ELSE (CASE WHEN regexp_full_match(trim(translate(replace(product_size, ',', '.'), 'gr|', '')), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(translate(replace(product_size, ',', '.'), 'gr|', '')) AS DECIMAL(38,10)) END) END AS DOUBLE), 0) AS peso_em_g,
         product_size AS raw_size
  FROM (SELECT *, row_number() OVER (PARTITION BY code_product_id ORDER BY source_file DESC, line_no DESC) AS rn
        FROM bp WHERE code_product_id IS NOT NULL) WHERE rn = 1
),
ml AS (SELECT si.*, so.code_customer_id, so.date_create, so.region_delivery, sp.code_product_id, sp.product_name, sp.peso_em_g FROM si JOIN so USING (code_order_id) JOIN sp ON (CASE WHEN regexp_full_match(trim(si.product_id), '[+-]?\d+(\.0+)?') THEN TRY_CAST(TRY_CAST(trim(si.product_id) AS DECIMAL(38,0)) AS BIGINT) END) = sp.code_product_id),
bk AS (SELECT DISTINCT code_order_id, code_product_id FROM ml),
n AS (SELECT count(DISTINCT code_order_id) AS baskets FROM bk),
sup AS (SELECT code_product_id, count(*) AS orders FROM bk GROUP BY 1),
pr AS (SELECT a.code_product_id AS product_a, b.code_product_id AS product_b, count(*) AS orders_both
       FROM bk a JOIN bk b ON a.code_order_id = b.code_order_id AND a.code_product_id < b.code_product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, sa.orders AS orders_a, sb.orders AS orders_b,
  orders_both / sa.orders AS confidence_ab, orders_both * n.baskets / (sa.orders * sb.orders) AS lift
FROM pr JOIN sup sa ON sa.code_product_id = product_a JOIN sup sb ON sb.code_product_id = product_b, n
WHERE orders_both >= 5
