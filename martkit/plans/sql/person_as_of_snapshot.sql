-- Rows of the person dimension valid on 2023-12-01 (valid_to inclusive).
SELECT person_id, full_name, first_name, last_name, title, photo_url, viewable, score, platform_id, organization_id, data_key, data_hash, load_time, created_at, updated_at, valid_from, valid_to FROM dim_person
WHERE valid_from <= DATE '2023-12-01' AND (valid_to IS NULL OR valid_to >= DATE '2023-12-01')
