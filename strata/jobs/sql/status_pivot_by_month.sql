WITH so AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_order_id
                                 ORDER BY datalog DESC, date_update DESC NULLS LAST) AS rn
    FROM order_feed WHERE code_order_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT (CASE WHEN (CASE WHEN regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL THEN substr(date_create, 1, 7) END) AS order_month,
  count(*) FILTER (WHERE lower(trim(status)) = 'pending') AS pending,
  count(*) FILTER (WHERE lower(trim(status)) = 'processing') AS processing,
  count(*) FILTER (WHERE lower(trim(status)) = 'complete') AS complete,
  count(*) FILTER (WHERE lower(trim(status)) = 'canceled') AS canceled,
  count(*) FILTER (WHERE lower(trim(status)) = 'closed') AS closed,
  count(*) FILTER (WHERE lower(trim(status)) = 'holded') AS holded,
  count(*) FILTER (WHERE lower(trim(status)) IS NULL OR lower(trim(status)) NOT IN ('pending', 'processing', 'complete', 'canceled', 'closed', 'holded')) AS other,
  count(*) AS orders
FROM so GROUP BY 1
