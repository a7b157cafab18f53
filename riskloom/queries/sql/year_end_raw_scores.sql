-- The summed coefficients of each member with a payer in the last period of each year.
-- uses: risk_factors_monthly, year_ends
SELECT person_id, payer, data_source, payment_year, model_version, risk_model_code,
       sum(coefficient::DECIMAL(18, 3)) AS raw
FROM risk_factors_monthly NATURAL JOIN year_ends
WHERE payer IS NOT NULL
GROUP BY ALL
