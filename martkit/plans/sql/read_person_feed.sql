-- The person feed in its declared column order.
SELECT full_name, first_name, last_name, title, photo_url, score, platform_id, organization_id,
       data_key, data_hash, load_time, digest, arrived_at FROM person
