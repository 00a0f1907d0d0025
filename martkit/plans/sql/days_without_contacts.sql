-- Days of 2024 that are the run date of no contact.
WITH days AS (
  SELECT CAST(d AS DATE) AS data_date
  FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) s(d)),
seen AS (SELECT DISTINCT business_run_date AS b FROM person_contact WHERE business_run_date IS NOT NULL)
SELECT data_date, year(data_date) AS year, month(data_date) AS month,
       strftime(data_date, '%b') AS month_name, day(data_date) AS day_of_mon,
       CAST(dayofweek(data_date) AS VARCHAR) AS day_of_week, weekofyear(data_date) AS week_of_year,
       dayofyear(data_date) AS day_of_year,
       (SELECT max(b) FROM seen WHERE b < data_date) AS last_contact_date
FROM days WHERE data_date NOT IN (SELECT b FROM seen)
