-- The person dimension after the SCD 1 load, without the fresh surrogate ids.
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
SELECT CASE WHEN chg THEN b.full_name ELSE d.full_name END AS full_name,
       CASE WHEN chg THEN b.first_name ELSE d.first_name END AS first_name,
       CASE WHEN chg THEN b.last_name ELSE d.last_name END AS last_name,
       CASE WHEN chg THEN b.title ELSE d.title END AS title,
       CASE WHEN chg THEN b.photo_url ELSE d.photo_url END AS photo_url,
       d.viewable,
       CASE WHEN chg THEN b.score ELSE d.score END AS score,
       CASE WHEN chg THEN b.platform_id ELSE d.platform_id END AS platform_id,
       CASE WHEN chg THEN b.organization_id ELSE d.organization_id END AS organization_id,
       CASE WHEN chg THEN b.data_key ELSE d.data_key END AS data_key,
       CASE WHEN chg THEN b.data_hash ELSE d.data_hash END AS data_hash,
       CASE WHEN chg THEN b.load_time ELSE d.load_time END AS load_time,
       d.created_at,
       CASE WHEN chg THEN b.load_time ELSE d.updated_at END AS updated_at,
       d.valid_from,
       d.valid_to
FROM dim_person d LEFT JOIN b ON d.data_key = b.data_key AND d.valid_to IS NULL,
     LATERAL (SELECT COALESCE(d.valid_to IS NULL AND b.data_key IS NOT NULL AND d.data_hash <> b.data_hash, false) AS chg) x
UNION ALL
SELECT full_name, first_name, last_name, title, photo_url, true AS viewable, score,
       platform_id, organization_id, data_key, data_hash, load_time,
       TIMESTAMP '2024-05-01 00:00:00' AS created_at, load_time AS updated_at,
       DATE '2024-05-01' AS valid_from, CAST(NULL AS DATE) AS valid_to
FROM batch
WHERE data_key IS NULL
   OR data_key NOT IN (SELECT data_key FROM dim_person WHERE valid_to IS NULL AND data_key IS NOT NULL)
