WITH so AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_order_id
                                 ORDER BY datalog DESC, date_update DESC NULLS LAST) AS rn
    FROM order_feed WHERE code_order_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT CAST((CASE WHEN regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') END) AS DATE) AS day, count(*) AS orders, coalesce(sum(val_ordered), 0) AS value_ordered,
  coalesce(sum(val_paid), 0) AS value_paid, count(*) FILTER (WHERE lower(trim(status)) = 'canceled') AS canceled
FROM so WHERE (CASE WHEN regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL GROUP BY 1
