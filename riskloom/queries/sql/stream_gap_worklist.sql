-- Chronic V28 HCCs coded in 2025, with their first coding of 2026.
-- uses: line_diagnoses, diagnosis_map
SELECT person_id, payer, data_source, hcc_code,
       max(condition_date) FILTER (year(condition_date) = 2025) AS last_prior_date,
       min(condition_date) FILTER (year(condition_date) = 2026) AS closed_date,
       if(closed_date IS NULL, 'open', 'closed') AS status
FROM line_diagnoses NATURAL JOIN diagnosis_map
SEMI JOIN (FROM code_sets WHERE set_name = 'chronic_hccs' AND chronic_flag = 1) USING (model_version, hcc_code)
WHERE model_version = 'V28'
GROUP BY person_id, payer, data_source, hcc_code
HAVING last_prior_date IS NOT NULL
