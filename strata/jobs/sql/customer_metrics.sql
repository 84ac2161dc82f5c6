WITH so AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_order_id
                                 ORDER BY datalog DESC, date_update DESC NULLS LAST) AS rn
    FROM order_feed WHERE code_order_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT code_customer_id, code_customer_id IN (SELECT id FROM customer_feed WHERE id IS NOT NULL) AS known,
  count(*) AS orders, sum(val_ordered) AS value_ordered, sum(val_paid) AS value_paid,
  min((CASE WHEN regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') END)) AS first_order, max((CASE WHEN regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') END)) AS last_order
FROM so WHERE code_customer_id IS NOT NULL GROUP BY code_customer_id
