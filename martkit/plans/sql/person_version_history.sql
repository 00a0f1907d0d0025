-- Every version across the dimension and its history, dense-ranked by load_time per key.
WITH rows AS (
  SELECT 'dimension' AS origin, person_id, data_key, data_hash, title, load_time, valid_from, valid_to
  FROM dim_person WHERE data_key IS NOT NULL
  UNION ALL
  SELECT 'history', person_id, data_key, data_hash, title, load_time, valid_from, valid_to
  FROM person_history WHERE data_key IS NOT NULL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY data_key ORDER BY load_time) AS INTEGER) AS version_no
FROM rows
