-- Latest contacts between each pair of organizations.
WITH cdedup AS (SELECT DISTINCT * FROM person_contact),
cranked AS (
  SELECT *, row_number() OVER (PARTITION BY data_key ORDER BY load_time DESC NULLS LAST,
    data_hash DESC NULLS LAST, person_key DESC NULLS LAST, contact_key DESC NULLS LAST,
    relationship_score DESC NULLS LAST) AS rn
  FROM cdedup WHERE data_key IS NOT NULL),
contacts AS (
  SELECT person_key, contact_key, relationship_score FROM cranked WHERE rn = 1
  UNION ALL
  SELECT person_key, contact_key, relationship_score FROM cdedup WHERE data_key IS NULL),
open_persons AS (
  SELECT data_key, organization_id FROM (
    SELECT *, row_number() OVER (PARTITION BY data_key ORDER BY person_id DESC) AS rn
    FROM dim_person WHERE valid_to IS NULL AND data_key IS NOT NULL) WHERE rn = 1),
orgs AS (SELECT DISTINCT organization_id, organization_name FROM organization)
SELECT p.organization_id AS person_organization_id, q.organization_id AS contact_organization_id,
       any_value(po.organization_name) AS person_organization,
       any_value(qo.organization_name) AS contact_organization,
       COUNT(*) AS contacts, COUNT(DISTINCT c.person_key) AS persons,
       AVG(c.relationship_score) FILTER (WHERE NOT isnan(c.relationship_score)) AS mean_score
FROM contacts c
LEFT JOIN open_persons p ON c.person_key = p.data_key
LEFT JOIN open_persons q ON c.contact_key = q.data_key
LEFT JOIN orgs po ON p.organization_id = po.organization_id
LEFT JOIN orgs qo ON q.organization_id = qo.organization_id
GROUP BY 1, 2
