-- Persons per organization at each month end from July 2023 to April 2024.
WITH ends AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end, last_day(CAST(m - INTERVAL 1 MONTH AS DATE)) AS prior_end
  FROM generate_series(DATE '2023-07-01', DATE '2024-04-01', INTERVAL 1 MONTH) s(m)),
members AS (
  SELECT DISTINCT e.month_end, p.data_key, p.organization_id, 'now' AS side
  FROM ends e JOIN dim_person p ON p.valid_from <= e.month_end AND (p.valid_to IS NULL OR p.valid_to >= e.month_end)
  WHERE p.data_key IS NOT NULL
  UNION ALL
  SELECT DISTINCT e.month_end, p.data_key, p.organization_id, 'before'
  FROM ends e JOIN dim_person p ON p.valid_from <= e.prior_end AND (p.valid_to IS NULL OR p.valid_to >= e.prior_end)
  WHERE p.data_key IS NOT NULL),
sides AS (
  SELECT month_end, data_key, organization_id, bool_or(side = 'now') AS here, bool_or(side = 'before') AS earlier
  FROM members GROUP BY 1, 2, 3)
SELECT month_end, organization_id, COUNT(*) FILTER (WHERE here) AS headcount,
       COUNT(*) FILTER (WHERE here AND NOT earlier) AS joined,
       COUNT(*) FILTER (WHERE earlier AND NOT here) AS left_count
FROM sides GROUP BY 1, 2
