WITH RECURSIVE lc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY datalog DESC, updated_at DESC NULLS LAST) AS rn
    FROM customer_feed WHERE id IS NOT NULL
  ) WHERE rn = 1
),
links AS (SELECT DISTINCT id, link FROM (
            SELECT id, 'e:' || lower(nullif(trim(email), '')) AS link FROM lc
            UNION ALL SELECT id, 't:' || nullif(trim(taxvat), '') FROM lc) WHERE link IS NOT NULL),
edges AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM links a JOIN links b USING (link)),
reach(id, comp) AS (SELECT src, dst FROM edges UNION SELECT r.id, e.dst FROM reach r JOIN edges e ON r.comp = e.src),
c AS (SELECT id, min(comp) AS cluster_id FROM reach GROUP BY id),
s AS (SELECT cluster_id, count(*) AS cluster_size FROM c GROUP BY 1)
SELECT id, cluster_id, cluster_size FROM c JOIN s USING (cluster_id) WHERE cluster_size >= 2
