-- Dimension rows breaking not-null, key or reference rules.
SELECT person_id, data_key, 'not_null:data_key' AS rule FROM dim_person WHERE data_key IS NULL
UNION ALL
SELECT person_id, data_key, 'not_null:data_hash' FROM dim_person WHERE data_hash IS NULL
UNION ALL
SELECT person_id, data_key, 'unique:person_id' FROM dim_person
WHERE person_id IN (SELECT person_id FROM dim_person GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL
SELECT person_id, data_key, 'fk:platform_id' FROM dim_person
WHERE platform_id IS NOT NULL AND platform_id NOT IN (SELECT platform_id FROM platform WHERE platform_id IS NOT NULL)
UNION ALL
SELECT person_id, data_key, 'fk:organization_id' FROM dim_person
WHERE organization_id IS NOT NULL
  AND organization_id NOT IN (SELECT organization_id FROM organization WHERE organization_id IS NOT NULL)
