WITH d AS (SELECT file_name, ltrim(content, chr(65279)) AS t FROM customer_json),
ok AS (SELECT file_name, from_json(json_extract(t, '$.customers'), '[{"id": "BIGINT", "created_at": "VARCHAR", "updated_at": "VARCHAR", "dob": "VARCHAR", "email": "VARCHAR", "firstname": "VARCHAR", "lastname": "VARCHAR", "gender": "BIGINT", "taxvat": "VARCHAR", "addresses": [{"region_code": "VARCHAR", "country": "VARCHAR", "default_shipping": "BOOLEAN", "default_billing": "BOOLEAN"}], "extension_attributes": {"is_subscribed": "BOOLEAN", "customer_child": ["VARCHAR"]}, "custom_attributes": [{"attribute_code": "VARCHAR", "value": "VARCHAR"}]}]') AS recs FROM d
       WHERE json_valid(t) AND json_type(t) = 'OBJECT' AND list_contains(json_keys(t), 'customers')),
r AS (SELECT file_name, CAST(i AS INTEGER) AS position, recs[i] AS c FROM ok, range(1, len(recs) + 1) AS x(i)),
u AS (SELECT id, created_at, updated_at, dob, email, firstname, lastname, gender, taxvat, addresses, extension_attributes, custom_attributes, datalog, false AS from_landing FROM customer_feed
      UNION ALL SELECT c.id, c.created_at, c.updated_at, c.dob, c.email, c.firstname, c.lastname, c.gender, c.taxvat, c.addresses, c.extension_attributes, c.custom_attributes, TIMESTAMPTZ '2025-01-01 08:00:00+00', true FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY datalog DESC, updated_at DESC NULLS LAST) AS rn FROM u WHERE id IS NOT NULL)
SELECT id, created_at, updated_at, dob, email, firstname, lastname, gender, taxvat, addresses, extension_attributes, custom_attributes, from_landing FROM k WHERE rn = 1
