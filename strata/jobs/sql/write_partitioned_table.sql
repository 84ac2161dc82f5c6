SELECT code_order_id, datalog, source_file, strftime(datalog AT TIME ZONE 'UTC', '%Y') AS year_partition, strftime(datalog AT TIME ZONE 'UTC', '%m') AS month_partition, strftime(datalog AT TIME ZONE 'UTC', '%d') AS day_partition, count(*) AS rows
FROM order_feed GROUP BY ALL
