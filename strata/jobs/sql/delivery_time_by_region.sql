WITH so AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_order_id
                                 ORDER BY datalog DESC, date_update DESC NULLS LAST) AS rn
    FROM order_feed WHERE code_order_id IS NOT NULL
  ) WHERE rn = 1
),
t AS (SELECT upper(trim(region_delivery)) AS region_delivery, (epoch_us((CASE WHEN regexp_full_match(date_delivered, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_delivered, '%Y-%m-%d %H:%M:%S') END)) - epoch_us((CASE WHEN regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') END))) / 3.6e9 AS hours FROM so),
v AS (SELECT * FROM t WHERE hours IS NOT NULL AND hours >= 0)
SELECT region_delivery, count(*) AS delivered, avg(hours) AS mean_hours, quantile_disc(hours, 0.5) AS median_hours, max(hours) AS max_hours
FROM v GROUP BY 1
