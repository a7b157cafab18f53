-- Open evidence counted per living member.
-- uses: suspect_list_open
SELECT person_id, payer, data_source, sex AS patient_sex, birth_date AS patient_birth_date,
       floor((DATE '2026-06-30' - birth_date) / 365.25)::INT AS patient_age, count(*)::INT AS suspecting_gaps
FROM suspect_list_open JOIN patients USING (person_id, data_source)
WHERE death_date IS NULL
GROUP BY ALL
