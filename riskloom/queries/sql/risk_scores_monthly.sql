-- The rounded scores of the factor types, added up.
-- uses: risk_scores_by_factor_type
SELECT person_id, payer, data_source, risk_model_code, enrollment_status, enrollment_status_default, orec_default,
       payment_year, collection_start_date, collection_end_date,
       sum(COLUMNS('.*risk_score.*')::DECIMAL(18, 3))::DOUBLE AS '\0', member_months
FROM risk_scores_by_factor_type
GROUP BY ALL
