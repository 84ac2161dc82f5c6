WITH hdr AS (SELECT file_name, string_split(line, '¢') AS h FROM product_lines WHERE line_no = 1),
acc AS (SELECT p.file_name, string_split(p.line, '¢') AS f, hdr.h FROM product_lines p JOIN hdr USING (file_name)
        WHERE p.line_no > 1 AND NOT regexp_full_match(p.line, '\s*') AND len(string_split(p.line, '¢')) = len(hdr.h)),
cells AS (SELECT CAST(i AS INTEGER) AS position, h[i] AS column_name, f[i] AS value FROM acc, range(1, len(h) + 1) AS t(i)),
names AS (SELECT DISTINCT CAST(i AS INTEGER) AS position, h[i] AS column_name FROM hdr, range(1, len(h) + 1) AS t(i)),
agg AS (SELECT position, column_name, count(*) AS n,
          bool_and(regexp_full_match(value, '[+-]?\d+') AND TRY_CAST(value AS BIGINT) BETWEEN -2147483648 AND 2147483647) AS is_int,
          bool_and(regexp_full_match(value, '[+-]?\d+') AND TRY_CAST(value AS BIGINT) IS NOT NULL) AS is_big,
          bool_and(regexp_full_match(value, '[+-]?\d+(\.\d+)?')) AS is_dbl
        FROM cells WHERE value <> '' GROUP BY 1, 2)
SELECT position, column_name,
  CASE WHEN is_int THEN 'int' WHEN is_big THEN 'bigint' WHEN is_dbl THEN 'double' ELSE 'string' END AS inferred_type,
  coalesce(n, 0) AS values
FROM names LEFT JOIN agg USING (position, column_name)
