-- Latest contacts per organization of the person's current row.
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
cur AS (SELECT data_key, organization_id FROM dim_person WHERE valid_to IS NULL AND data_key IS NOT NULL)
SELECT d.organization_id, COUNT(*) AS contacts, COUNT(DISTINCT c.person_key) AS persons
FROM contacts c LEFT JOIN cur d ON c.person_key = d.data_key
GROUP BY 1
