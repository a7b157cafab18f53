-- Raw rows, staged rows and staged persons per table and feed.
-- uses: staged_eligibility, staged_member_months, staged_diagnoses, staged_lab_results
WITH kept_whole AS (
    SELECT 'patients' AS table_name, data_source, person_id FROM patients
    UNION ALL SELECT 'medical_claims', data_source, person_id FROM medical_claims
    UNION ALL SELECT 'observations', data_source, person_id FROM observations
    UNION ALL SELECT 'medications', data_source, person_id FROM medications
    UNION ALL SELECT 'pharmacy_claims', data_source, person_id FROM pharmacy_claims
), raw AS (
    FROM kept_whole
    UNION ALL SELECT 'eligibility', data_source, person_id FROM eligibility
    UNION ALL SELECT 'member_months', data_source, person_id FROM member_months
    UNION ALL SELECT 'diagnoses', data_source, person_id FROM diagnoses
    UNION ALL SELECT 'lab_results', data_source, person_id FROM lab_results
), staged AS (
    FROM kept_whole
    UNION ALL SELECT 'eligibility', data_source, person_id FROM staged_eligibility
    UNION ALL SELECT 'member_months', data_source, person_id FROM staged_member_months
    UNION ALL SELECT 'diagnoses', data_source, person_id FROM staged_diagnoses
    UNION ALL SELECT 'lab_results', data_source, person_id FROM staged_lab_results
)
SELECT table_name, data_source, raw_rows, ifnull(kept, 0) AS staged_rows, ifnull(persons, 0) AS staged_persons
FROM (SELECT table_name, data_source, count(*) AS raw_rows FROM raw GROUP BY ALL)
LEFT JOIN (SELECT table_name, data_source, count(*) AS kept, count(DISTINCT person_id) AS persons
           FROM staged GROUP BY ALL) USING (table_name, data_source)
