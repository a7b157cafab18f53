-- Decimal arithmetic per version. A quotient passes through twelve decimals, which restores exact halves.
-- uses: risk_factors_monthly, exact_rates, member_months_by_year
WITH per_version AS (
    SELECT *, raw * share AS weighted, round((weighted / divisor)::DECIMAL(28, 12), 3) AS normalized,
           round(normalized * retained, 3) AS paid
    FROM (SELECT * EXCLUDE (risk_factor_description, coefficient), sum(coefficient::DECIMAL(18, 3)) AS raw
          FROM risk_factors_monthly GROUP BY ALL)
    JOIN exact_rates USING (model_version, payment_year)
)
SELECT person_id, payer, data_source, factor_type, risk_model_code, enrollment_status,
       enrollment_status_default, orec_default,
       round(sum(weighted) FILTER (model_version = 'V24'), 3)::DOUBLE AS v24_risk_score,
       round(sum(weighted) FILTER (model_version = 'V28'), 3)::DOUBLE AS v28_risk_score,
       round(sum(weighted), 3)::DOUBLE AS blended_risk_score,
       sum(normalized)::DOUBLE AS normalized_risk_score,
       sum(paid)::DOUBLE AS payment_risk_score,
       sum(paid * member_months)::DOUBLE AS payment_risk_score_weighted_by_months,
       member_months, payment_year, collection_start_date, collection_end_date
FROM per_version
LEFT JOIN (SELECT * RENAME (calendar_year AS payment_year) FROM member_months_by_year)
    USING (person_id, payer, data_source, payment_year)
GROUP BY ALL
