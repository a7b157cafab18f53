-- The factor table with exact coefficients of three decimals.
SELECT * EXCLUDE (payment_year) REPLACE (round(coefficient::VARCHAR::DECIMAL(28, 12), 3) AS coefficient)
FROM model_factors
