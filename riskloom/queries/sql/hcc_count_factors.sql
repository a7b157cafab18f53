-- The surcharge for the number of paid HCCs.
-- uses: scored_hccs, priced_factors
SELECT person_id, payer, data_source, hcc_count, f.description, f.coefficient::DOUBLE AS coefficient,
       model_version, payment_year, collection_start_date, collection_end_date
FROM (SELECT * EXCLUDE (hcc_code), count(*)::INT AS hcc_count FROM scored_hccs GROUP BY ALL) m
JOIN priced_factors f USING (model_version, enrollment_status, institutional_status)
WHERE f.factor_type = 'HCC Count' AND f.payment_hcc_count = if(hcc_count > 9, '>=10', hcc_count::VARCHAR)
  AND (institutional_status = 'Yes'
       OR (f.medicaid_status = m.medicaid_status AND f.dual_status = m.dual_status AND f.orec = m.orec))
