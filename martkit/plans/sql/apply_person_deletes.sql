-- Open versions of delete-only keys closed.
WITH tagged AS (
  SELECT data_key, MAX(load_time) FILTER (WHERE digest = 'DELETE') AS t,
         COUNT(*) FILTER (WHERE digest IS NULL OR digest <> 'DELETE') AS upserts
  FROM person WHERE data_key IS NOT NULL GROUP BY 1),
del AS (SELECT data_key, t FROM tagged WHERE t IS NOT NULL AND upserts = 0)
SELECT d.person_id, d.full_name, d.first_name, d.last_name, d.title, d.photo_url, d.viewable,
       d.score, d.platform_id, d.organization_id, d.data_key, d.data_hash, d.load_time,
       d.created_at, d.updated_at, d.valid_from,
       CASE WHEN d.valid_to IS NULL AND x.data_key IS NOT NULL
            THEN greatest(d.valid_from, CAST(x.t AS DATE) - 1) ELSE d.valid_to END AS valid_to
FROM dim_person d LEFT JOIN del x ON d.data_key = x.data_key AND d.valid_to IS NULL
