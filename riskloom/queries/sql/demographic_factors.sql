-- The base coefficient of each scored member.
-- uses: scored_members
SELECT person_id, payer, data_source, enrollment_status, risk_model_code, base_coefficient::DOUBLE AS coefficient,
       model_version, payment_year, collection_start_date, collection_end_date
FROM scored_members
