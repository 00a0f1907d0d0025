-- The organization snapshot dimension.
SELECT CAST(organization_id AS BIGINT) AS organization_id, organization_name, short_name
FROM organization
