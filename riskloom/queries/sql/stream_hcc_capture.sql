-- All pairs of an accepted line and a mapped diagnosis, summarized per HCC.
-- uses: dated_eligible_lines, diagnosis_map
SELECT person_id, payer, data_source, payment_year, model_version, hcc_code,
       min(condition_date) AS first_condition_date,
       min(greatest(l.ingest_datetime, d.ingest_datetime)) AS first_known_at, count(DISTINCT claim_id) AS claims
FROM dated_eligible_lines l
JOIN diagnoses d USING (person_id, payer, data_source, claim_id)
JOIN diagnosis_map USING (payment_year)
WHERE code_system = 'icd-10-cm' AND condition_code = normalized_code
GROUP BY ALL
