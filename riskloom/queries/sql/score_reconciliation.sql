-- Scores adjusted once on the V28 total against the mart's, at the end of 2025.
-- uses: risk_factors_monthly, risk_scores_monthly, exact_rates
WITH once AS (
    SELECT person_id, payer, data_source, risk_model_code, round(raw * share, 3) AS blended_risk_score,
           round((raw * share / divisor)::DECIMAL(28, 12), 3) AS normalized_risk_score,
           round(normalized_risk_score * retained, 3) AS payment_risk_score
    FROM (SELECT person_id, payer, data_source, risk_model_code, model_version, payment_year,
                 sum(coefficient::DECIMAL(18, 3)) AS raw
          FROM risk_factors_monthly WHERE collection_end_date = '2025-12-31' AND model_version = 'V28' GROUP BY ALL)
    JOIN exact_rates USING (model_version, payment_year)
), sides AS (
    SELECT 'missing_or_changed' AS failure, person_id, payer, data_source, risk_model_code,
           COLUMNS('_risk_score$')::DOUBLE
    FROM once
    UNION ALL
    SELECT 'unexpected', person_id, payer, data_source, risk_model_code, COLUMNS('^[bnp].*_risk_score$')
    FROM risk_scores_monthly WHERE collection_end_date = '2025-12-31'
)
FROM sides
QUALIFY count(*) OVER (PARTITION BY person_id, payer, data_source, risk_model_code, blended_risk_score,
                                    normalized_risk_score, payment_risk_score) = 1
