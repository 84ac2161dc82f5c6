WITH h AS (SELECT file_name, string_split(line, '¢') AS header FROM product_lines WHERE line_no = 1),
b AS (
  SELECT p.file_name, line_no, string_split(line, '¢') AS f, header FROM product_lines p JOIN h USING (file_name)
  WHERE line_no > 1 AND NOT regexp_full_match(line, '\s*') AND len(string_split(line, '¢')) = len(header)
)
SELECT file_name, line_no, CAST(nullif(f[list_position(header, 'code_product_id')], '') AS INTEGER) AS code_product_id,
  nullif(f[list_position(header, 'product_name')], '') AS product_name, nullif(f[list_position(header, 'brand')], '') AS brand,
  nullif(f[list_position(header, 'product_size')], '') AS product_size,
  CAST(replace(nullif(f[list_position(header, 'list_price')], ''), ',', '.') AS DOUBLE) AS list_price
FROM b
