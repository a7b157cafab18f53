-- The factors of each member's last period of payment year 2025.
-- uses: risk_factors_monthly
SELECT * EXCLUDE (enrollment_status, risk_model_code, collection_start_date, collection_end_date)
FROM risk_factors_monthly
WHERE payment_year = 2025
QUALIFY rank() OVER (PARTITION BY person_id, payer, data_source ORDER BY collection_end_date DESC) = 1
