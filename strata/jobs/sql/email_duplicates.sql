WITH lc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY datalog DESC, updated_at DESC NULLS LAST) AS rn
    FROM customer_feed WHERE id IS NOT NULL
  ) WHERE rn = 1
),
k AS (SELECT DISTINCT id, lower(nullif(trim(email), '')) AS email_key FROM lc)
SELECT email_key, count(*) AS customers, list_sort(list(id)) AS ids FROM k WHERE email_key IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
