-- The staged member export with insert defaults.
SELECT CAST(NULL AS BIGINT) AS person_id, full_name, first_name, last_name, title, photo_url,
       true AS viewable, score, platform_id, organization_id, data_key, data_hash, load_time,
       TIMESTAMP '2024-05-01 00:00:00' AS created_at, load_time AS updated_at,
       DATE '2024-05-01' AS valid_from, CAST(NULL AS DATE) AS valid_to
FROM (SELECT display_name AS full_name, given_name AS first_name, family_name AS last_name,
       job_title AS title, avatar_url AS photo_url, TRY_CAST(trim(rating, ' ') AS DOUBLE) AS score,
       platform_ref AS platform_id, org_id AS organization_id, member_ref AS data_key,
       row_digest AS data_hash, exported_at AS load_time FROM member_export)
