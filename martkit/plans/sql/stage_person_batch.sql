-- The feed staged through the latest dim_person registration (names trimmed of spaces).
SELECT trim(full_name, ' ') AS full_name, trim(first_name, ' ') AS first_name,
       trim(last_name, ' ') AS last_name, title, photo_url, score, platform_id, organization_id,
       data_key, data_hash, load_time, load_time AS updated_at
FROM person
