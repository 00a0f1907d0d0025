-- Changed, aged open rows closed; nothing inserted.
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
SELECT d.person_id, d.full_name, d.first_name, d.last_name, d.title, d.photo_url, d.viewable,
       d.score, d.platform_id, d.organization_id, d.data_key, d.data_hash, d.load_time,
       d.created_at, d.updated_at, d.valid_from,
       CASE WHEN d.valid_to IS NULL AND b.data_key IS NOT NULL AND d.data_hash <> b.data_hash
                 AND d.valid_from < CAST(b.load_time AS DATE) - 1
            THEN CAST(b.load_time AS DATE) - 1 ELSE d.valid_to END AS valid_to
FROM dim_person d LEFT JOIN (SELECT * FROM batch WHERE data_key IS NOT NULL) b
  ON d.data_key = b.data_key AND d.valid_to IS NULL
