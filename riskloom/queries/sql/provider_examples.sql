-- The claims that provider effects are fitted to, with their number of V28 HCCs under the 2026 map.
-- uses: line_diagnoses, diagnosis_map
SELECT person_id, payer, data_source, claim_id, rendering_npi, count(DISTINCT hcc_code) AS hccs
FROM line_diagnoses
NATURAL JOIN (SELECT person_id, payer, data_source, claim_id, min(rendering_npi) AS rendering_npi
              FROM medical_claims WHERE rendering_npi IS NOT NULL GROUP BY ALL)
LEFT JOIN (FROM diagnosis_map WHERE payment_year = 2026 AND model_version = 'V28') USING (condition_code)
GROUP BY ALL
