-- Failed statements with the table they merged into.
SELECT event_id, event_time,
       CASE WHEN strpos(event_query, 'MERGE INTO ') > 0
            THEN regexp_extract(event_query, 'MERGE INTO (\S*)', 1) END AS target,
       NULLIF(event_message, '') AS message
FROM ctrl_log WHERE event_status = 'FAILED'
