WITH so AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_order_id
                                 ORDER BY datalog DESC, date_update DESC NULLS LAST) AS rn
    FROM order_feed WHERE code_order_id IS NOT NULL
  ) WHERE rn = 1
),
per AS (SELECT code_customer_id, count(*) AS orders, sum(val_paid) AS value_paid FROM so WHERE code_customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY value_paid DESC) AS INTEGER) AS rank FROM per WHERE value_paid IS NOT NULL AND value_paid <> 0)
SELECT * FROM r WHERE rank <= 20
