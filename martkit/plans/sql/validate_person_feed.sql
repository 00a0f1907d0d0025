-- Each feed row with its first problem.
WITH n AS (
  SELECT p.*, row_number() OVER (PARTITION BY full_name, first_name, last_name, title, photo_url,
      score, platform_id, organization_id, data_key, data_hash, load_time, digest, arrived_at) AS copy_no,
    (SELECT MAX(q.load_time) FROM person q WHERE q.data_key = p.data_key AND q.arrived_at < p.arrived_at) AS newer
  FROM person p)
SELECT full_name, first_name, last_name, title, photo_url, score, platform_id, organization_id,
       data_key, data_hash, load_time, digest, arrived_at,
       CASE WHEN copy_no > 1 THEN 'repeat'
            WHEN data_key IS NULL THEN 'null_key'
            WHEN data_hash IS NULL THEN 'null_hash'
            WHEN platform_id IS NOT NULL AND platform_id NOT IN (SELECT platform_id FROM platform) THEN 'unknown_platform'
            WHEN organization_id IS NOT NULL AND organization_id NOT IN (SELECT organization_id FROM organization) THEN 'unknown_organization'
            WHEN load_time < newer THEN 'late' END AS problem
FROM n
