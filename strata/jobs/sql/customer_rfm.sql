WITH so AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_order_id
                                 ORDER BY datalog DESC, date_update DESC NULLS LAST) AS rn
    FROM order_feed WHERE code_order_id IS NOT NULL
  ) WHERE rn = 1
),
b AS (SELECT *, (CASE WHEN regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') END) AS order_time FROM so WHERE code_customer_id IS NOT NULL AND (CASE WHEN regexp_full_match(date_create, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_create, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL),
per AS (SELECT code_customer_id, CAST(floor((epoch_us(TIMESTAMP '2024-10-01 00:00:00') - epoch_us(max(order_time))) / 86400000000) AS INTEGER) AS recency_days,
               count(*) AS frequency, sum(coalesce(val_paid, 0)) AS monetary FROM b GROUP BY 1),
n AS (SELECT count(*) AS n FROM per)
SELECT code_customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM per, n
