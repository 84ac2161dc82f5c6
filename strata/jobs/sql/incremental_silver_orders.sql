WITH so AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_order_id
                                 ORDER BY datalog DESC, date_update DESC NULLS LAST) AS rn
    FROM order_feed WHERE code_order_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT code_customer_id, code_order_id, date_create, date_delivered, date_update, items, region_delivery, status, val_ordered, val_paid, strftime(datalog AT TIME ZONE 'UTC', '%Y') AS year_partition, strftime(datalog AT TIME ZONE 'UTC', '%m') AS month_partition, strftime(datalog AT TIME ZONE 'UTC', '%d') AS day_partition FROM so
