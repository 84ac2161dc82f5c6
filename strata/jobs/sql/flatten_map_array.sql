SELECT id, datalog, CAST(i AS INTEGER) AS position, addresses[i].region_code AS region_code, addresses[i].country AS country,
  addresses[i].default_shipping AS default_shipping, addresses[i].default_billing AS default_billing
FROM customer_feed, range(1, len(addresses) + 1) AS t(i) WHERE addresses IS NOT NULL
