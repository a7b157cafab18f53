-- Surcharges whose two HCCs are both paid.
-- uses: scored_hccs, hcc_hierarchy, priced_factors
SELECT person_id, payer, data_source, hcc_code AS hcc_code_1, hcc_code_2, f.description,
       f.coefficient::DOUBLE AS coefficient, model_version, payment_year, collection_start_date, collection_end_date
FROM scored_hccs m
JOIN priced_factors f USING (model_version, enrollment_status, institutional_status, hcc_code)
JOIN (SELECT person_id, payer, data_source, collection_end_date, model_version, hcc_code AS hcc_code_2
      FROM hcc_hierarchy) USING (person_id, payer, data_source, collection_end_date, model_version, hcc_code_2)
WHERE f.factor_type = 'Disease Interaction'
  AND (institutional_status = 'Yes'
       OR (f.medicaid_status = m.medicaid_status AND f.dual_status = m.dual_status AND f.orec = m.orec))
