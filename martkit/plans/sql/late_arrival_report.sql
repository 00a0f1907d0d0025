-- Feed rows arriving after a newer version of their key had arrived.
SELECT p.data_key, p.load_time, p.arrived_at,
       (SELECT MAX(q.load_time) FROM person q
        WHERE q.data_key = p.data_key AND q.arrived_at < p.arrived_at) AS newer_load_time
FROM person p
WHERE p.data_key IS NOT NULL
  AND p.load_time < (SELECT MAX(q.load_time) FROM person q
                     WHERE q.data_key = p.data_key AND q.arrived_at < p.arrived_at)
