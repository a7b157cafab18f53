-- The adjustment rates as decimals; a zero normalization factor counts as missing.
SELECT model_version, payment_year, blend_weight::DECIMAL(9, 3) AS share,
       nullif(normalization_factor, 0)::DECIMAL(9, 3) AS divisor, 1 - coding_adjustment::DECIMAL(9, 3) AS retained
FROM model_factors
WHERE factor_type = 'Adjustment'
