SELECT code_order_id, datalog, date_update, status,
  CAST(row_number() OVER (PARTITION BY code_order_id ORDER BY datalog, date_update NULLS FIRST) AS INTEGER) AS version_no,
  CAST(count(*) OVER (PARTITION BY code_order_id) AS INTEGER) AS versions
FROM order_feed WHERE code_order_id IS NOT NULL
