WITH so AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_order_id
                                 ORDER BY datalog DESC, date_update DESC NULLS LAST) AS rn
    FROM order_feed WHERE code_order_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT (CASE WHEN (CASE WHEN regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL THEN substr(date_create, 1, 7) END) AS order_month, lower(trim(status)) AS status, upper(trim(region_delivery)) AS region_delivery,
  count(*) AS orders, sum(val_ordered) AS value_ordered, sum(val_paid) AS value_paid
FROM so GROUP BY ALL
