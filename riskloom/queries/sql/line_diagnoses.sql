-- Each eligible line with each ICD-10-CM code of its claim.
-- uses: eligible_claim_lines
SELECT DISTINCT l.*, d.normalized_code AS condition_code
FROM eligible_claim_lines l
JOIN diagnoses d USING (person_id, payer, data_source, claim_id)
WHERE d.code_system = 'icd-10-cm' AND d.normalized_code IS NOT NULL
