WITH lc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY datalog DESC, updated_at DESC NULLS LAST) AS rn
    FROM customer_feed WHERE id IS NOT NULL
  ) WHERE rn = 1
),
so AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_order_id
                                 ORDER BY datalog DESC, date_update DESC NULLS LAST) AS rn
    FROM order_feed WHERE code_order_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT id, email, created_at FROM lc WHERE id NOT IN (SELECT code_customer_id FROM so WHERE code_customer_id IS NOT NULL)
