WITH so AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_order_id
                                 ORDER BY datalog DESC, date_update DESC NULLS LAST) AS rn
    FROM order_feed WHERE code_order_id IS NOT NULL
  ) WHERE rn = 1
),
k AS (SELECT upper(trim(region_delivery)) AS region_delivery, (CASE WHEN (CASE WHEN regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL THEN substr(date_create, 1, 7) END) AS order_month, val_ordered FROM so)
SELECT 'region_month' AS level, region_delivery, order_month, count(*) AS orders, sum(val_ordered) AS value_ordered FROM k GROUP BY 2, 3
UNION ALL SELECT 'region', region_delivery, NULL, count(*), sum(val_ordered) FROM k GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, count(*), sum(val_ordered) FROM k
