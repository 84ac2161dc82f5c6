WITH od AS (SELECT source_file, count(*) AS d FROM (SELECT DISTINCT * FROM order_feed) GROUP BY 1),
cd AS (SELECT source_file, count(*) AS d FROM (SELECT DISTINCT * FROM customer_feed) GROUP BY 1),
o AS (SELECT 'order_feed' AS table_name, source_file, count(*) AS rows, count(DISTINCT code_order_id) AS keys FROM order_feed GROUP BY 2),
c AS (SELECT 'customer_feed' AS table_name, source_file, count(*) AS rows, count(DISTINCT id) AS keys FROM customer_feed GROUP BY 2)
SELECT table_name, source_file, rows, d AS distinct_rows, rows - d AS copies, keys FROM o JOIN od USING (source_file)
UNION ALL
SELECT table_name, source_file, rows, d, rows - d, keys FROM c JOIN cd USING (source_file)
