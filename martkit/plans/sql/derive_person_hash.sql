-- Change hash: MD5 of length-prefixed hash fields, '-' for null.
SELECT full_name, first_name, last_name, title, platform_id, md5(concat_ws('|', CASE WHEN full_name IS NULL THEN '-' ELSE CAST(strlen(full_name) AS VARCHAR) || ':' || full_name END, CASE WHEN first_name IS NULL THEN '-' ELSE CAST(strlen(first_name) AS VARCHAR) || ':' || first_name END, CASE WHEN last_name IS NULL THEN '-' ELSE CAST(strlen(last_name) AS VARCHAR) || ':' || last_name END, CASE WHEN title IS NULL THEN '-' ELSE CAST(strlen(title) AS VARCHAR) || ':' || title END, CASE WHEN platform_id IS NULL THEN '-' ELSE CAST(strlen(CAST(platform_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(platform_id AS VARCHAR) END)) AS derived_hash
FROM person
