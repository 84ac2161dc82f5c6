SELECT 'order_feed' AS table_name, 'date_create' AS column_name, count(*) AS values, count(*) - count(date_create) AS nulls, count(*) FILTER (WHERE k = 'empty') AS empty, count(*) FILTER (WHERE k = 'malformed') AS malformed, count(*) FILTER (WHERE k = 'impossible') AS impossible, count(*) FILTER (WHERE k = 'future') AS future, count(*) FILTER (WHERE k = 'before_1900') AS before_1900 FROM (SELECT date_create, CASE WHEN date_create IS NULL THEN NULL WHEN trim(date_create) = '' THEN 'empty' WHEN NOT regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN 'malformed' WHEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'impossible' WHEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') > (SELECT max(datalog) AT TIME ZONE 'UTC' FROM order_feed) THEN 'future' WHEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') < TIMESTAMP '1900-01-01' THEN 'before_1900' END AS k FROM order_feed)
UNION ALL
SELECT 'order_feed' AS table_name, 'date_delivered' AS column_name, count(*) AS values, count(*) - count(date_delivered) AS nulls, count(*) FILTER (WHERE k = 'empty') AS empty, count(*) FILTER (WHERE k = 'malformed') AS malformed, count(*) FILTER (WHERE k = 'impossible') AS impossible, count(*) FILTER (WHERE k = 'future') AS future, count(*) FILTER (WHERE k = 'before_1900') AS before_1900 FROM (SELECT date_delivered, CASE WHEN date_delivered IS NULL THEN NULL WHEN trim(date_delivered) = '' THEN 'empty' WHEN NOT regexp_full_match(date_delivered, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN 'malformed' WHEN try_strptime(date_delivered, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'impossible' WHEN try_strptime(date_delivered, '%Y-%m-%d %H:%M:%S') > (SELECT max(datalog) AT TIME ZONE 'UTC' FROM order_feed) THEN 'future' WHEN try_strptime(date_delivered, '%Y-%m-%d %H:%M:%S') < TIMESTAMP '1900-01-01' THEN 'before_1900' END AS k FROM order_feed)
UNION ALL
SELECT 'order_feed' AS table_name, 'date_update' AS column_name, count(*) AS values, count(*) - count(date_update) AS nulls, count(*) FILTER (WHERE k = 'empty') AS empty, count(*) FILTER (WHERE k = 'malformed') AS malformed, count(*) FILTER (WHERE k = 'impossible') AS impossible, count(*) FILTER (WHERE k = 'future') AS future, count(*) FILTER (WHERE k = 'before_1900') AS before_1900 FROM (SELECT date_update, CASE WHEN date_update IS NULL THEN NULL WHEN trim(date_update) = '' THEN 'empty' WHEN NOT regexp_full_match(date_update, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN 'malformed' WHEN try_strptime(date_update, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'impossible' WHEN try_strptime(date_update, '%Y-%m-%d %H:%M:%S') > (SELECT max(datalog) AT TIME ZONE 'UTC' FROM order_feed) THEN 'future' WHEN try_strptime(date_update, '%Y-%m-%d %H:%M:%S') < TIMESTAMP '1900-01-01' THEN 'before_1900' END AS k FROM order_feed)
UNION ALL
SELECT 'customer_feed' AS table_name, 'created_at' AS column_name, count(*) AS values, count(*) - count(created_at) AS nulls, count(*) FILTER (WHERE k = 'empty') AS empty, count(*) FILTER (WHERE k = 'malformed') AS malformed, count(*) FILTER (WHERE k = 'impossible') AS impossible, count(*) FILTER (WHERE k = 'future') AS future, count(*) FILTER (WHERE k = 'before_1900') AS before_1900 FROM (SELECT created_at, CASE WHEN created_at IS NULL THEN NULL WHEN trim(created_at) = '' THEN 'empty' WHEN NOT regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN 'malformed' WHEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'impossible' WHEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') > (SELECT max(datalog) AT TIME ZONE 'UTC' FROM customer_feed) THEN 'future' WHEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') < TIMESTAMP '1900-01-01' THEN 'before_1900' END AS k FROM customer_feed)
UNION ALL
SELECT 'customer_feed' AS table_name, 'updated_at' AS column_name, count(*) AS values, count(*) - count(updated_at) AS nulls, count(*) FILTER (WHERE k = 'empty') AS empty, count(*) FILTER (WHERE k = 'malformed') AS malformed, count(*) FILTER (WHERE k = 'impossible') AS impossible, count(*) FILTER (WHERE k = 'future') AS future, count(*) FILTER (WHERE k = 'before_1900') AS before_1900 FROM (SELECT updated_at, CASE WHEN updated_at IS NULL THEN NULL WHEN trim(updated_at) = '' THEN 'empty' WHEN NOT regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN 'malformed' WHEN try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'impossible' WHEN try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') > (SELECT max(datalog) AT TIME ZONE 'UTC' FROM customer_feed) THEN 'future' WHEN try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') < TIMESTAMP '1900-01-01' THEN 'before_1900' END AS k FROM customer_feed)
UNION ALL
SELECT 'customer_feed' AS table_name, 'dob' AS column_name, count(*) AS values, count(*) - count(dob) AS nulls, count(*) FILTER (WHERE k = 'empty') AS empty, count(*) FILTER (WHERE k = 'malformed') AS malformed, count(*) FILTER (WHERE k = 'impossible') AS impossible, count(*) FILTER (WHERE k = 'future') AS future, count(*) FILTER (WHERE k = 'before_1900') AS before_1900 FROM (SELECT dob, CASE WHEN dob IS NULL THEN NULL WHEN trim(dob) = '' THEN 'empty' WHEN NOT regexp_full_match(dob, '\d{4}-\d{2}-\d{2}') THEN 'malformed' WHEN try_strptime(dob, '%Y-%m-%d') IS NULL THEN 'impossible' WHEN try_strptime(dob, '%Y-%m-%d') > (SELECT max(datalog) AT TIME ZONE 'UTC' FROM customer_feed) THEN 'future' WHEN try_strptime(dob, '%Y-%m-%d') < TIMESTAMP '1900-01-01' THEN 'before_1900' END AS k FROM customer_feed)
