-- Same-hash updates that changed score or photo.
WITH d AS (SELECT DISTINCT * FROM person WHERE data_key IS NOT NULL),
o AS (
  SELECT data_key, load_time, arrived_at, data_hash, score, photo_url,
         row_number() OVER w AS rn, lag(data_hash) OVER w AS prev_hash,
         lag(score) OVER w AS prev_score, lag(photo_url) OVER w AS prev_photo
  FROM d
  WINDOW w AS (PARTITION BY data_key ORDER BY load_time NULLS FIRST, arrived_at NULLS FIRST,
               data_hash NULLS FIRST, score NULLS FIRST, photo_url NULLS FIRST,
               full_name NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
               title NULLS FIRST, platform_id NULLS FIRST, organization_id NULLS FIRST,
               digest NULLS FIRST))
SELECT data_key, load_time, arrived_at,
       score IS DISTINCT FROM prev_score AS score_changed,
       photo_url IS DISTINCT FROM prev_photo AS photo_changed
FROM o
WHERE rn > 1 AND data_hash IS NOT NULL AND data_hash = prev_hash
  AND (score IS DISTINCT FROM prev_score OR photo_url IS DISTINCT FROM prev_photo)
