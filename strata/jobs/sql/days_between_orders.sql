WITH so AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_order_id
                                 ORDER BY datalog DESC, date_update DESC NULLS LAST) AS rn
    FROM order_feed WHERE code_order_id IS NOT NULL
  ) WHERE rn = 1
),
b AS (SELECT *, (CASE WHEN regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') END) AS order_time FROM so WHERE code_customer_id IS NOT NULL AND (CASE WHEN regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL),
g AS (SELECT code_customer_id, (epoch_us(order_time) - epoch_us(lag(order_time) OVER (PARTITION BY code_customer_id ORDER BY order_time))) / 86400e6 AS gap FROM b)
SELECT code_customer_id, count(*) AS orders, avg(gap) AS mean_gap_days, max(gap) AS max_gap_days FROM g GROUP BY 1 HAVING count(*) >= 2
