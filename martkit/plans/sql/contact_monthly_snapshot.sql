-- Live contacts per person at each month end from January to April 2024.
WITH dates AS (
  SELECT unnest([DATE '2024-01-31', DATE '2024-02-29', DATE '2024-03-31', DATE '2024-04-30']) AS snapshot_date),
ranked AS (
  SELECT d.snapshot_date, c.*, row_number() OVER (
    PARTITION BY d.snapshot_date, c.data_key
    ORDER BY c.load_time DESC, coalesce(c.digest = 'DELETE', false) DESC, c.data_hash DESC NULLS LAST,
      c.person_key DESC NULLS LAST, c.relationship_score DESC NULLS LAST,
      c.internal_contact DESC NULLS LAST) AS rn
  FROM dates d JOIN person_contact c ON CAST(c.load_time AS DATE) <= d.snapshot_date
  WHERE c.data_key IS NOT NULL)
SELECT snapshot_date, person_key, COUNT(*) AS contacts,
       COUNT(*) FILTER (WHERE internal_contact) AS internal,
       AVG(relationship_score) FILTER (WHERE NOT isnan(relationship_score)) AS mean_score
FROM ranked WHERE rn = 1 AND digest IS DISTINCT FROM 'DELETE' GROUP BY 1, 2
