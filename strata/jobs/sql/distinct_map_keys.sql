SELECT a.attribute_code, count(*) AS entries, count(DISTINCT id) AS customers
FROM (SELECT id, unnest(custom_attributes) AS a FROM customer_feed) WHERE a.attribute_code IS NOT NULL GROUP BY 1
