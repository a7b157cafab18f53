-- Year-end disease factors with the eligible lines whose diagnoses map to them.
-- uses: disease_factors, year_ends, line_diagnoses, diagnosis_map
SELECT person_id, payer, data_source, payment_year, model_version, hcc_code, coefficient,
       count(DISTINCT claim_id) AS supporting_claims, count(DISTINCT condition_code) AS supporting_codes,
       min(condition_date) AS first_date, max(condition_date) AS last_date,
       first(claim_id ORDER BY condition_date DESC, claim_id) AS latest_claim_id,
       min(claim_id) = max(claim_id) AS single_claim
FROM disease_factors NATURAL JOIN year_ends NATURAL JOIN (FROM line_diagnoses NATURAL JOIN diagnosis_map)
GROUP BY ALL
