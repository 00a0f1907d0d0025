-- Latest contacts resolved to the person version valid on their run date.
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
  SELECT * FROM cdedup WHERE data_key IS NULL)
SELECT c.data_key, c.person_key, c.business_run_date, d.person_id
FROM contacts c LEFT JOIN dim_person d
  ON d.data_key = c.person_key AND d.valid_from <= c.business_run_date
 AND (d.valid_to IS NULL OR c.business_run_date <= d.valid_to)
