-- Pre-load images of changed, aged open rows.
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
  SELECT * FROM dedup WHERE data_key IS NULL)
SELECT d.* FROM dim_person d
WHERE d.valid_to IS NULL AND EXISTS (
  SELECT 1 FROM batch b WHERE b.data_key = d.data_key AND d.data_hash <> b.data_hash
    AND d.valid_from < CAST(b.load_time AS DATE) - 1)
