WITH v AS (
  SELECT * FROM order_feed WHERE code_order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code_order_id, datalog ORDER BY date_update DESC NULLS LAST) = 1
),
s AS (SELECT *, lead(datalog) OVER (PARTITION BY code_order_id ORDER BY datalog) AS until FROM v)
SELECT l.datalog AS as_of, lower(trim(status)) AS status, count(*) AS orders, sum(val_ordered) AS value_ordered
FROM (SELECT DISTINCT datalog FROM order_feed) l JOIN s ON s.datalog <= l.datalog AND (until IS NULL OR until > l.datalog)
GROUP BY ALL
