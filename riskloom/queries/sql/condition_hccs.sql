-- ICD-10-CM conditions with the HCCs of the payment year after their date.
-- uses: prepared_conditions, diagnosis_map, described_hccs
SELECT DISTINCT person_id, payer, data_source, claim_id, recorded_date, condition_type, code AS icd_10_cm_code,
       model_version, hcc_code, hcc_description
FROM prepared_conditions
LEFT JOIN diagnosis_map ON condition_code = code AND payment_year - 1 = year(recorded_date)
LEFT JOIN described_hccs USING (model_version, hcc_code)
WHERE code_type = 'icd-10-cm'
