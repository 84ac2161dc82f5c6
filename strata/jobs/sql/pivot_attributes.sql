WITH lc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY datalog DESC, updated_at DESC NULLS LAST) AS rn
    FROM customer_feed WHERE id IS NOT NULL
  ) WHERE rn = 1
)
SELECT id, list_filter(custom_attributes, lambda x: x.attribute_code = 'change_password_required' AND x.value IS NOT NULL)[1].value AS change_password_required, list_filter(custom_attributes, lambda x: x.attribute_code = 'child_qty' AND x.value IS NOT NULL)[1].value AS child_qty, list_filter(custom_attributes, lambda x: x.attribute_code = 'customer_status' AND x.value IS NOT NULL)[1].value AS customer_status, list_filter(custom_attributes, lambda x: x.attribute_code = 'loyalty_tier' AND x.value IS NOT NULL)[1].value AS loyalty_tier
FROM lc WHERE len(list_filter(custom_attributes, lambda x: x.attribute_code IS NOT NULL)) > 0
