-- In-row history after the SCD 3 person load (one element per changed or inserted row).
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
b AS (SELECT * FROM batch WHERE data_key IS NOT NULL)
SELECT d.data_key, d.valid_to IS NULL AS row_open, 1 AS element_no, b.data_hash, b.load_time
FROM dim_person d JOIN b ON d.data_key = b.data_key AND d.data_hash <> b.data_hash
UNION ALL
SELECT b.data_key, true, 1, b.data_hash, b.load_time FROM b
WHERE NOT EXISTS (SELECT 1 FROM dim_person d WHERE d.data_key = b.data_key)
UNION ALL
SELECT data_key, true, 1, data_hash, load_time FROM batch WHERE data_key IS NULL
