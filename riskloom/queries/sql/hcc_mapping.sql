-- Mapped diagnoses per period; V28 HCC 223 needs a sibling in the same period.
-- uses: eligible_conditions_monthly, diagnosis_map
SELECT *
FROM (SELECT DISTINCT person_id, payer, data_source, condition_code, hcc_code, model_version,
             payment_year, collection_start_date, collection_end_date
      FROM eligible_conditions_monthly JOIN diagnosis_map USING (payment_year, condition_code))
QUALIFY (model_version, hcc_code) <> ('V28', '223')
     OR bool_or(hcc_code IN ('221', '222', '224', '225', '226'))
            OVER (PARTITION BY person_id, payer, data_source, collection_end_date, model_version)
