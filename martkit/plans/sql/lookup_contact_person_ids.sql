-- Contact rows resolved to the person's current dimension id.
SELECT c.data_key, c.person_key, c.person_id, d.person_id AS dim_person_id
FROM person_contact c JOIN dim_person d ON d.data_key = c.person_key AND d.valid_to IS NULL
