-- Size and freshness of each raw source on 2024-05-01.
SELECT 'person' AS source, COUNT(*) AS row_count, MAX(load_time) AS newest_time,
       MAX(arrived_at) AS newest_arrival,
       CAST(DATE '2024-05-01' - CAST(MAX(load_time) AS DATE) AS INTEGER) AS lag_days FROM person
UNION ALL
SELECT 'person_contact', COUNT(*), MAX(load_time), MAX(arrived_at),
       CAST(DATE '2024-05-01' - CAST(MAX(load_time) AS DATE) AS INTEGER) FROM person_contact
UNION ALL
SELECT 'member_export', COUNT(*), MAX(exported_at), CAST(NULL AS TIMESTAMP),
       CAST(DATE '2024-05-01' - CAST(MAX(exported_at) AS DATE) AS INTEGER) FROM member_export
