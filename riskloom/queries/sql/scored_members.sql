-- Each member and period with the demographic cell that each model version has for it.
-- uses: member_demographics, priced_factors
SELECT m.*, f.model_version, f.coefficient AS base_coefficient,
       CASE WHEN f.plan_segment = 'C-SNP' THEN 'SNPNE' WHEN enrollment_status = 'New' THEN 'E'
            WHEN m.institutional_status = 'Yes' THEN 'INS' ELSE 'C' || m.dual_status[1] || m.orec[1] END
           AS risk_model_code
FROM member_demographics m
JOIN priced_factors f USING (enrollment_status, gender, age_group)
WHERE f.factor_type = 'Demographic'
  AND NOT (f.model_version = 'V24' AND m.payment_year > 2025)
  AND if(enrollment_status = 'New' AND m.institutional_snp_flag = 1, f.plan_segment = 'C-SNP', f.plan_segment IS NULL)
  AND (enrollment_status = 'Institutional'
       OR (enrollment_status = 'New' AND f.medicaid_status = m.medicaid_status
           AND f.orec = if(m.originally_disabled_flag = 'No', 'Aged', 'Disabled'))
       OR (enrollment_status = 'Continuing' AND f.medicaid_status = m.medicaid_status
           AND f.dual_status = m.dual_status AND f.orec = m.orec AND f.institutional_status = m.institutional_status))
