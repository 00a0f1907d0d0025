-- Latest contacts per platform type and month.
WITH cdedup AS (SELECT DISTINCT * FROM person_contact),
cranked AS (
  SELECT *, row_number() OVER (PARTITION BY data_key ORDER BY load_time DESC NULLS LAST,
    data_hash DESC NULLS LAST, person_id DESC NULLS LAST, contact_id DESC NULLS LAST,
    person_key DESC NULLS LAST, contact_key DESC NULLS LAST, internal_contact DESC NULLS LAST,
    relationship_score DESC NULLS LAST, last_activity_time DESC NULLS LAST,
    business_run_date DESC NULLS LAST, platform_id DESC NULLS LAST, digest DESC NULLS LAST,
    arrived_at DESC NULLS LAST) AS rn
  FROM cdedup WHERE data_key IS NOT NULL),
contacts AS (
  SELECT * EXCLUDE (rn) FROM cranked WHERE rn = 1
  UNION ALL
  SELECT * FROM cdedup WHERE data_key IS NULL),
plat AS (SELECT DISTINCT platform_id, platform_type FROM platform)
SELECT pl.platform_type, CAST(date_trunc('month', c.business_run_date) AS DATE) AS month,
       COUNT(*) AS contacts, COUNT(*) FILTER (WHERE c.internal_contact) AS internal,
       AVG(c.relationship_score) FILTER (WHERE NOT isnan(c.relationship_score)) AS mean_score
FROM contacts c LEFT JOIN plat pl ON c.platform_id = pl.platform_id
GROUP BY 1, 2
