-- The stream's final counts equal the batch summary.
SELECT CAST(event_time AS DATE) AS day, COALESCE(event_status, 'UNKNOWN') AS status,
       COUNT(*) AS statements,
       COUNT(*) FILTER (WHERE event_message IS NOT NULL AND event_message <> '') AS with_message
FROM ctrl_log GROUP BY 1, 2
