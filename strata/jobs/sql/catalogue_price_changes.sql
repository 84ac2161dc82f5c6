WITH hdr AS (SELECT file_name, string_split(line, '¢') AS h FROM product_lines WHERE line_no = 1),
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
pf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code_product_id, source_file ORDER BY line_no DESC) AS rn
                      FROM bp WHERE code_product_id IS NOT NULL) WHERE rn = 1),
p AS (SELECT code_product_id, source_file AS file_name, (CASE WHEN regexp_full_match(trim(list_price), '[+-]?\d+([.,]\d+)?') THEN CAST(replace(trim(list_price), ',', '.') AS DOUBLE) END) AS list_price FROM pf)
SELECT *, lag(list_price) OVER (PARTITION BY code_product_id ORDER BY file_name) AS previous_price,
  list_price - lag(list_price) OVER (PARTITION BY code_product_id ORDER BY file_name) AS change
FROM p
