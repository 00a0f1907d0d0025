-- Person rows newer than the newest load_time in the dimension.
SELECT full_name, first_name, last_name, title, photo_url, score, platform_id, organization_id,
       data_key, data_hash, load_time, digest, arrived_at FROM person
WHERE load_time > (SELECT COALESCE(MAX(load_time), TIMESTAMP '1900-01-01 00:00:00') FROM dim_person)
