WITH hdr AS (SELECT file_name, len(string_split(line, '¢')) AS n FROM product_lines WHERE line_no = 1),
b AS (SELECT p.file_name, p.line_no, p.line, hdr.n, len(string_split(p.line, '¢')) AS have,
             length(p.line) - length(translate(p.line, '|,', '')) AS c
      FROM product_lines p JOIN hdr USING (file_name) WHERE p.line_no > 1 AND NOT regexp_full_match(p.line, '\s*'))
SELECT file_name, line_no, line,
  CASE WHEN have > n THEN 'too_many' WHEN c = n - have THEN 'repaired' ELSE 'ambiguous' END AS status,
  CASE WHEN have < n AND c = n - have THEN translate(line, '|,', '¢¢') END AS repaired_line
FROM b WHERE have <> n
