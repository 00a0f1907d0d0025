-- Open versions of the person dimension.
SELECT person_id, full_name, first_name, last_name, title, photo_url, viewable, score, platform_id, organization_id, data_key, data_hash, load_time, created_at, updated_at, valid_from, valid_to FROM dim_person WHERE valid_to IS NULL
