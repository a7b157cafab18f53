-- Paid HCCs with the coefficient of the member's segment.
-- uses: scored_hccs, priced_factors
SELECT person_id, payer, data_source, hcc_code, f.description AS hcc_description, risk_model_code,
       f.coefficient::DOUBLE AS coefficient, model_version, payment_year, collection_start_date, collection_end_date
FROM scored_hccs m
JOIN priced_factors f USING (model_version, enrollment_status, institutional_status, hcc_code)
WHERE f.factor_type = 'Disease' AND enrollment_status <> 'New'
  AND (institutional_status = 'Yes'
       OR (f.medicaid_status = m.medicaid_status AND f.dual_status = m.dual_status AND f.orec = m.orec))
