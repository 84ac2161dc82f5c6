WITH so AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_order_id
                                 ORDER BY datalog DESC, date_update DESC NULLS LAST) AS rn
    FROM order_feed WHERE code_order_id IS NOT NULL
  ) WHERE rn = 1
),
b AS (SELECT *, (CASE WHEN regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') END) AS order_time FROM so WHERE code_customer_id IS NOT NULL AND (CASE WHEN regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL),
m AS (SELECT DISTINCT code_customer_id, substr(date_create, 1, 7) AS month FROM b),
c AS (SELECT code_customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT cohort_month, CAST(date_diff('month', CAST(cohort_month || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INTEGER) AS month_offset, count(*) AS active
      FROM m JOIN c USING (code_customer_id) GROUP BY 1, 2)
SELECT cohort_month, month_offset, active, cohort_size, active / cohort_size AS retention FROM a JOIN s USING (cohort_month)
