-- Surcharges for HCCs of disabled members.
-- uses: scored_hccs, priced_factors
SELECT person_id, payer, data_source, hcc_code, f.description, f.coefficient::DOUBLE AS coefficient,
       model_version, payment_year, collection_start_date, collection_end_date
FROM scored_hccs m
JOIN priced_factors f USING (model_version, enrollment_status, institutional_status, hcc_code)
WHERE f.factor_type = 'Disabled Interaction' AND m.orec = 'Disabled'
