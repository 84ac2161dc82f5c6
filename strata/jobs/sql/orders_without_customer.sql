WITH so AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_order_id
                                 ORDER BY datalog DESC, date_update DESC NULLS LAST) AS rn
    FROM order_feed WHERE code_order_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT code_order_id, code_customer_id, CASE WHEN code_customer_id IS NULL THEN 'null' ELSE 'unknown' END AS reason
FROM so WHERE code_customer_id IS NULL OR code_customer_id NOT IN (SELECT id FROM customer_feed WHERE id IS NOT NULL)
