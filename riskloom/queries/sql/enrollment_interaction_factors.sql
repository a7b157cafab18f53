-- Surcharges that depend on enrollment alone.
-- uses: scored_members, priced_factors
SELECT person_id, payer, data_source, f.description, f.coefficient::DOUBLE AS coefficient,
       model_version, payment_year, collection_start_date, collection_end_date
FROM scored_members m
JOIN priced_factors f USING (model_version, enrollment_status, institutional_status)
WHERE f.factor_type = 'Enrollment Interaction'
  AND ((institutional_status = 'Yes' AND m.medicaid_status = 'Yes')
       OR (institutional_status = 'No' AND m.originally_disabled_flag = 'Yes' AND f.gender = m.gender
           AND f.medicaid_status = m.medicaid_status AND f.dual_status = m.dual_status))
