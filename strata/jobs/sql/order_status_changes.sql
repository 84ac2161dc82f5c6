WITH v AS (SELECT DISTINCT code_order_id, datalog, date_update, lower(trim(status)) AS status FROM order_feed WHERE code_order_id IS NOT NULL),
m AS (SELECT code_order_id, status AS to_status, lag(status) OVER w AS from_status, row_number() OVER w AS rn FROM v
      WINDOW w AS (PARTITION BY code_order_id ORDER BY datalog, date_update NULLS FIRST))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT code_order_id) AS orders
FROM m WHERE rn > 1 AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2
