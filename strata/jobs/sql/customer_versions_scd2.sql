WITH v AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id, datalog ORDER BY updated_at DESC NULLS LAST) AS rn
                                      FROM customer_feed WHERE id IS NOT NULL) WHERE rn = 1)
SELECT id, datalog AS valid_from, lead(datalog) OVER (PARTITION BY id ORDER BY datalog) AS valid_to,
  lead(datalog) OVER (PARTITION BY id ORDER BY datalog) IS NULL AS is_current, email, taxvat, updated_at,
  CAST(coalesce(len(addresses), 0) AS INTEGER) AS addresses
FROM v
