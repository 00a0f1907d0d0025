-- Stage one of the member export through its field map.
SELECT display_name AS full_name, given_name AS first_name, family_name AS last_name,
       job_title AS title, avatar_url AS photo_url, TRY_CAST(trim(rating, ' ') AS DOUBLE) AS score,
       platform_ref AS platform_id, org_id AS organization_id, member_ref AS data_key,
       row_digest AS data_hash, exported_at AS load_time FROM member_export
