-- Each member's last monthly score of payment year 2025.
-- uses: risk_scores_monthly
SELECT person_id, payer, data_source, COLUMNS('risk_score'), member_months, payment_year
FROM risk_scores_monthly
WHERE payment_year = 2025
QUALIFY rank() OVER (PARTITION BY person_id, payer, data_source ORDER BY collection_end_date DESC) = 1
