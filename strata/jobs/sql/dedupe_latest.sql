WITH lc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY datalog DESC, updated_at DESC NULLS LAST) AS rn
    FROM customer_feed WHERE id IS NOT NULL
  ) WHERE rn = 1
)
SELECT id, created_at, updated_at, dob, email, firstname, lastname, gender, taxvat, addresses, extension_attributes, custom_attributes, datalog FROM lc
