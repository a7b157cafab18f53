-- All six kinds of factor under one label, with the member's context.
-- uses: scored_members, member_default_flags, disease_factors, enrollment_interaction_factors
-- uses: disabled_interaction_factors, disease_interaction_factors, hcc_count_factors
WITH every_factor AS (
    SELECT person_id, payer, data_source, model_version, payment_year, collection_start_date, collection_end_date,
           base_coefficient::DOUBLE AS coefficient, 'Demographic' AS factor_type,
           format('{}, {} Years, {} Enrollee, {}Medicaid, {} Dual, {}, {}Institutional', gender, age_group,
                  enrollment_status, if(medicaid_status = 'Yes', '', 'Non-'), dual_status, orec,
                  if(institutional_status = 'Yes', '', 'Non-')) AS description
    FROM scored_members
    UNION ALL BY NAME
    SELECT *, 'Disease' AS factor_type, format('{} (HCC {})', hcc_description, hcc_code) AS description
    FROM disease_factors
    UNION ALL BY NAME SELECT *, 'Enrollment Interaction' AS factor_type FROM enrollment_interaction_factors
    UNION ALL BY NAME SELECT *, 'Disabled Interaction' AS factor_type FROM disabled_interaction_factors
    UNION ALL BY NAME SELECT *, 'Disease Interaction' AS factor_type FROM disease_interaction_factors
    UNION ALL BY NAME SELECT *, 'HCC Count' AS factor_type FROM hcc_count_factors
)
SELECT person_id, payer, data_source, m.enrollment_status, m.risk_model_code, COLUMNS('_default$'),
       factor_type, description AS risk_factor_description, coefficient, model_version,
       f.payment_year, f.collection_start_date, collection_end_date
FROM every_factor f
LEFT JOIN scored_members m USING (person_id, payer, data_source, collection_end_date, model_version)
LEFT JOIN member_default_flags USING (person_id, payer, data_source, collection_end_date)
