-- Antidepressants dispensed since five years before 2026-06-30.
-- uses: all_medications, concept_codes
SELECT DISTINCT person_id, payer, data_source, '155' AS hcc_code, drug_code,
       format('{}{}) dispensed on {}', concept_name, drug_code, dispensing_date) AS contributing_factor,
       dispensing_date AS suspect_date
FROM all_medications JOIN concept_codes ON code_type = code_system AND code = drug_code
WHERE concept = 'antidepressant medication' AND dispensing_date >= DATE '2021-06-30'
