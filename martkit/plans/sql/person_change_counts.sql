-- Monthly churn of the person feed.
WITH firsts AS (SELECT data_key, MIN(load_time) AS t FROM person WHERE data_key IS NOT NULL GROUP BY 1),
new_keys AS (SELECT CAST(date_trunc('month', t) AS DATE) AS month, COUNT(*) AS n FROM firsts GROUP BY 1)
SELECT CAST(date_trunc('month', load_time) AS DATE) AS month, COUNT(*) AS row_count,
       COUNT(DISTINCT data_key) AS keys, COALESCE(ANY_VALUE(nk.n), 0) AS new_keys,
       COUNT(*) FILTER (WHERE digest = 'DELETE') AS deletes
FROM person p LEFT JOIN new_keys nk ON nk.month = CAST(date_trunc('month', p.load_time) AS DATE)
GROUP BY 1
