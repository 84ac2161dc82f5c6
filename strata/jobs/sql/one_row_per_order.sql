WITH so AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_order_id
                                 ORDER BY datalog DESC, date_update DESC NULLS LAST) AS rn
    FROM order_feed WHERE code_order_id IS NOT NULL
  ) WHERE rn = 1
),
lc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY datalog DESC, updated_at DESC NULLS LAST) AS rn
    FROM customer_feed WHERE id IS NOT NULL
  ) WHERE rn = 1
),
sc AS (
  SELECT id, created_at, dob, email, firstname, gender, lastname, taxvat, updated_at,
         strftime(datalog AT TIME ZONE 'UTC', '%Y') AS year_partition, strftime(datalog AT TIME ZONE 'UTC', '%m') AS month_partition, strftime(datalog AT TIME ZONE 'UTC', '%d') AS day_partition,
         a.default_billing, a.region_code, a.country, a.default_shipping,
         list_filter(custom_attributes, lambda x: x.attribute_code = 'change_password_required' AND x.value IS NOT NULL)[1].value AS change_password_required,
         list_filter(custom_attributes, lambda x: x.attribute_code = 'child_qty' AND x.value IS NOT NULL)[1].value AS child_qty,
         list_filter(custom_attributes, lambda x: x.attribute_code = 'customer_status' AND x.value IS NOT NULL)[1].value AS customer_status,
         list_filter(custom_attributes, lambda x: x.attribute_code = 'loyalty_tier' AND x.value IS NOT NULL)[1].value AS loyalty_tier,
         extension_attributes.is_subscribed AS is_subscribed, extension_attributes.customer_child AS customer_child,
         CAST(CASE WHEN pos IS NULL THEN 1 ELSE len(addresses) - pos + 1 END AS INTEGER) AS cli_rn
  FROM (SELECT lc.*, t.pos, addresses[t.pos] AS a FROM lc
        LEFT JOIN LATERAL (SELECT unnest(range(1, len(lc.addresses) + 1)) AS pos) t ON true)
)
SELECT so.code_customer_id, so.code_order_id, so.date_create, so.date_delivered, so.date_update, so.items, so.region_delivery, so.status, so.val_ordered, so.val_paid, sc.id, sc.created_at, sc.dob, sc.email, sc.firstname, sc.gender, sc.lastname, sc.taxvat, sc.updated_at, sc.default_billing, sc.region_code, sc.country, sc.default_shipping, sc.change_password_required, sc.child_qty, sc.customer_status, sc.loyalty_tier, sc.is_subscribed, sc.customer_child, sc.cli_rn FROM so LEFT JOIN (SELECT * FROM sc WHERE cli_rn = 1) sc ON so.code_customer_id = sc.id
