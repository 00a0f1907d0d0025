-- The platform snapshot dimension.
SELECT CAST(platform_id AS BIGINT) AS platform_id, platform_name, platform_type FROM platform
