-- Ten persons with the most distinct contacts.
WITH c AS (SELECT person_key, COUNT(DISTINCT contact_key) AS contacts FROM person_contact GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY contacts DESC, person_key) AS INTEGER) AS rank,
       person_key, contacts
FROM c ORDER BY contacts DESC, person_key LIMIT 10
