WITH v AS (SELECT DISTINCT code_order_id, datalog, date_update, status FROM order_feed
           WHERE code_order_id IS NOT NULL AND (CASE WHEN regexp_full_match(date_update, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_update, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL),
e AS (SELECT r.code_order_id, r.datalog, r.date_update, r.status, max(s.date_update) AS newest_earlier
      FROM v r JOIN v s ON s.code_order_id = r.code_order_id AND s.datalog < r.datalog GROUP BY 1, 2, 3, 4)
SELECT code_order_id, datalog, date_update, status, newest_earlier,
  CAST(floor((epoch_us(datalog) - epoch_us((CASE WHEN regexp_full_match(date_update, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_update, '%Y-%m-%d %H:%M:%S') END) AT TIME ZONE 'UTC')) / 86400e6) AS INTEGER) AS delay_days
FROM e WHERE newest_earlier > date_update
