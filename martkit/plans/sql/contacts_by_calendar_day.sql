-- Latest contacts per business run date with calendar attributes.
WITH cdedup AS (SELECT DISTINCT * FROM person_contact),
cranked AS (
  SELECT *, row_number() OVER (PARTITION BY data_key ORDER BY load_time DESC NULLS LAST,
    data_hash DESC NULLS LAST, person_id DESC NULLS LAST, contact_id DESC NULLS LAST,
    person_key DESC NULLS LAST, contact_key DESC NULLS LAST, internal_contact DESC NULLS LAST,
    relationship_score DESC NULLS LAST, last_activity_time DESC NULLS LAST,
    business_run_date DESC NULLS LAST, platform_id DESC NULLS LAST, digest DESC NULLS LAST,
    arrived_at DESC NULLS LAST) AS rn
  FROM cdedup WHERE data_key IS NOT NULL),
contacts AS (
  SELECT * EXCLUDE (rn) FROM cranked WHERE rn = 1
  UNION ALL
  SELECT * FROM cdedup WHERE data_key IS NULL)
SELECT business_run_date, CAST(year(business_run_date) AS INTEGER) AS year,
       CAST(month(business_run_date) AS INTEGER) AS month,
       strftime(business_run_date, '%b') AS month_name,
       CAST(dayofweek(business_run_date) AS VARCHAR) AS day_of_week,
       CAST(weekofyear(business_run_date) AS INTEGER) AS week_of_year, COUNT(*) AS contacts
FROM contacts WHERE business_run_date IS NOT NULL GROUP BY 1
