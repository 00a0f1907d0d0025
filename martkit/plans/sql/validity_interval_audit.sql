-- Keys with overlapping versions, gaps or several open rows.
WITH ordered AS (
  SELECT data_key, valid_from, valid_to,
         lag(valid_to) OVER w AS prev_to, lag(person_id) OVER w AS prev_id
  FROM dim_person WHERE data_key IS NOT NULL
  WINDOW w AS (PARTITION BY data_key ORDER BY valid_from, person_id)),
counted AS (
  SELECT data_key, COUNT(*) AS versions,
         COUNT(*) FILTER (WHERE valid_to IS NULL) AS open_rows,
         COUNT(*) FILTER (WHERE prev_id IS NOT NULL AND (prev_to IS NULL OR valid_from <= prev_to)) AS "overlaps",
         COUNT(*) FILTER (WHERE prev_id IS NOT NULL AND prev_to IS NOT NULL
                          AND valid_from - prev_to > 1) AS gaps
  FROM ordered GROUP BY data_key)
SELECT * FROM counted WHERE open_rows > 1 OR "overlaps" > 0 OR gaps > 0
