-- The contact fact after loading the feed into an empty fact, without the fresh ids.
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
SELECT d.person_id, c.contact_id, c.internal_contact, true AS viewable_contact,
       c.relationship_score, c.last_activity_time, c.business_run_date, c.platform_id,
       c.data_key, c.data_hash, c.load_time, TIMESTAMP '2024-05-01 00:00:00' AS created_at,
       c.load_time AS updated_at, DATE '2024-05-01' AS valid_from, CAST(NULL AS DATE) AS valid_to
FROM contacts c JOIN dim_person d ON d.data_key = c.person_key AND d.valid_to IS NULL
