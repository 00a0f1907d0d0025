-- Person keys named by contacts that no person table knows.
SELECT person_key, COUNT(*) AS contact_rows FROM person_contact
WHERE person_key NOT IN (SELECT data_key FROM person WHERE data_key IS NOT NULL
                         UNION SELECT data_key FROM dim_person WHERE data_key IS NOT NULL)
GROUP BY 1
