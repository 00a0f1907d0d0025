-- Dry-run action counts per SCD type.
WITH dedup AS (SELECT DISTINCT * FROM person),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY data_key ORDER BY load_time DESC NULLS LAST,
    data_hash DESC NULLS LAST, full_name DESC NULLS LAST, first_name DESC NULLS LAST,
    last_name DESC NULLS LAST, title DESC NULLS LAST, photo_url DESC NULLS LAST,
    score DESC NULLS LAST, platform_id DESC NULLS LAST, organization_id DESC NULLS LAST,
    digest DESC NULLS LAST, arrived_at DESC NULLS LAST) AS rn
  FROM dedup WHERE data_key IS NOT NULL),
batch AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
  UNION ALL
  SELECT * FROM dedup WHERE data_key IS NULL),
open AS (SELECT * FROM dim_person WHERE valid_to IS NULL AND data_key IS NOT NULL),
b AS (SELECT * FROM batch WHERE data_key IS NOT NULL),
m AS (SELECT o.data_key, COALESCE(o.data_hash <> b.data_hash, false) AS ch,
             COALESCE(o.valid_from < CAST(b.load_time AS DATE) - 1, false) AS aged
      FROM open o JOIN b ON o.data_key = b.data_key),
s AS (SELECT
  (SELECT COUNT(*) FROM b WHERE data_key NOT IN (SELECT data_key FROM open))
    + (SELECT COUNT(*) FROM batch WHERE data_key IS NULL) AS ins,
  (SELECT COUNT(*) FROM m WHERE ch) AS changed,
  (SELECT COUNT(*) FROM m WHERE ch AND aged) AS aged,
  (SELECT COUNT(DISTINCT data_key) FROM m WHERE ch AND aged) AS reopened,
  (SELECT COUNT(*) FROM b WHERE data_key NOT IN (SELECT data_key FROM dim_person WHERE data_key IS NOT NULL))
    + (SELECT COUNT(*) FROM batch WHERE data_key IS NULL) AS ins3,
  (SELECT COUNT(*) FROM dim_person d JOIN b ON d.data_key = b.data_key WHERE d.data_hash <> b.data_hash) AS changed3,
  (SELECT COUNT(*) FROM dim_person) AS total),
t AS (
  SELECT 1 AS scd_type, ins AS i, changed AS o, 0 AS c, 0 AS a FROM s
  UNION ALL SELECT 2, ins + reopened, changed - aged, aged, 0 FROM s
  UNION ALL SELECT 3, ins3, changed3, 0, 0 FROM s
  UNION ALL SELECT 4, ins, changed, 0, aged FROM s
  UNION ALL SELECT 5, ins, changed, 0, aged FROM s
  UNION ALL SELECT 6, ins + reopened, changed - aged, aged, 0 FROM s)
SELECT CAST(scd_type AS INTEGER) AS scd_type, action, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT scd_type, 'insert' AS action, i AS row_count FROM t
  UNION ALL SELECT scd_type, 'overwrite', o FROM t
  UNION ALL SELECT scd_type, 'close', c FROM t
  UNION ALL SELECT scd_type, 'archive', a FROM t
  UNION ALL SELECT t.scd_type, 'keep', s.total - t.o - t.c FROM t, s)
