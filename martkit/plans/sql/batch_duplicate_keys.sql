-- Keys on more than one distinct feed row.
SELECT data_key, COUNT(*) AS row_count FROM (SELECT DISTINCT * FROM person) d
WHERE data_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
