WITH so AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_order_id
                                 ORDER BY datalog DESC, date_update DESC NULLS LAST) AS rn
    FROM order_feed WHERE code_order_id IS NOT NULL
  ) WHERE rn = 1
),
t AS (SELECT upper(trim(region_delivery)) AS region_delivery, (CASE WHEN (CASE WHEN regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL THEN substr(date_create, 1, 7) END) AS order_month, lower(trim(status)) AS status,
             (epoch_us((CASE WHEN regexp_full_match(date_update, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_update, '%Y-%m-%d %H:%M:%S') END)) - epoch_us((CASE WHEN regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') END))) / 3.6e9 AS hours
      FROM so WHERE lower(trim(status)) IN ('canceled', 'complete')
        AND try_strptime(date_update, '%Y-%m-%d %H:%M:%S') <= datalog)
SELECT region_delivery, order_month, status, count(*) AS orders, avg(hours) AS mean_hours,
  quantile_disc(hours, 0.5) AS median_hours, max(hours) AS max_hours
FROM t WHERE hours IS NOT NULL AND hours >= 0 GROUP BY ALL
