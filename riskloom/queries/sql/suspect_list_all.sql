-- Coding history, and the findings of the rules with the billing flag of their HCC.
-- uses: hcc_history, described_hccs, comorbidity_suspects, obesity_suspects, depression_screen_suspects
-- uses: kidney_lab_suspects, medication_suspects
WITH found AS (
    SELECT *, 'Comorbidity suspect' AS reason FROM comorbidity_suspects
    UNION ALL BY NAME SELECT *, 'Observation suspect' AS reason FROM obesity_suspects
    UNION ALL BY NAME SELECT *, 'Observation suspect' AS reason FROM depression_screen_suspects
    UNION ALL BY NAME SELECT *, 'Lab result suspect' AS reason FROM kidney_lab_suspects
    UNION ALL BY NAME SELECT *, 'Medication suspect' AS reason FROM medication_suspects
)
SELECT person_id, payer, data_source, model_version, hcc_code, hcc_description, 'Prior coding history' AS reason,
       contributing_factor, suspect_date, current_year_billed
FROM hcc_history
UNION
SELECT f.person_id, f.payer, f.data_source, f.model_version, f.hcc_code, f.hcc_description, f.reason,
       f.contributing_factor, f.suspect_date, h.current_year_billed
FROM (FROM found JOIN described_hccs USING (hcc_code)) f
LEFT JOIN hcc_history h
  ON h.person_id = f.person_id AND h.data_source = f.data_source AND h.model_version = 'V28'
 AND h.hcc_code = f.hcc_code AND (h.payer = f.payer OR f.reason = 'Observation suspect')
