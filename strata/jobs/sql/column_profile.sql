SELECT 'code_customer_id' AS column_name, count(*) AS rows, count(*) - count(code_customer_id) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT code_customer_id) AS distinct_values FROM order_feed
UNION ALL
SELECT 'code_order_id' AS column_name, count(*) AS rows, count(*) - count(code_order_id) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT code_order_id) AS distinct_values FROM order_feed
UNION ALL
SELECT 'date_create' AS column_name, count(*) AS rows, count(*) - count(date_create) AS nulls, count(*) FILTER (WHERE trim(date_create) = '') AS blanks, count(DISTINCT date_create) AS distinct_values FROM order_feed
UNION ALL
SELECT 'date_delivered' AS column_name, count(*) AS rows, count(*) - count(date_delivered) AS nulls, count(*) FILTER (WHERE trim(date_delivered) = '') AS blanks, count(DISTINCT date_delivered) AS distinct_values FROM order_feed
UNION ALL
SELECT 'date_update' AS column_name, count(*) AS rows, count(*) - count(date_update) AS nulls, count(*) FILTER (WHERE trim(date_update) = '') AS blanks, count(DISTINCT date_update) AS distinct_values FROM order_feed
UNION ALL
SELECT 'region_delivery' AS column_name, count(*) AS rows, count(*) - count(region_delivery) AS nulls, count(*) FILTER (WHERE trim(region_delivery) = '') AS blanks, count(DISTINCT region_delivery) AS distinct_values FROM order_feed
UNION ALL
SELECT 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls, count(*) FILTER (WHERE trim(status) = '') AS blanks, count(DISTINCT status) AS distinct_values FROM order_feed
UNION ALL
SELECT 'val_ordered' AS column_name, count(*) AS rows, count(*) - count(val_ordered) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT val_ordered) AS distinct_values FROM order_feed
UNION ALL
SELECT 'val_paid' AS column_name, count(*) AS rows, count(*) - count(val_paid) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT val_paid) AS distinct_values FROM order_feed
UNION ALL
SELECT 'datalog' AS column_name, count(*) AS rows, count(*) - count(datalog) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT datalog) AS distinct_values FROM order_feed
UNION ALL
SELECT 'source_file' AS column_name, count(*) AS rows, count(*) - count(source_file) AS nulls, count(*) FILTER (WHERE trim(source_file) = '') AS blanks, count(DISTINCT source_file) AS distinct_values FROM order_feed
