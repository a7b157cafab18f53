-- The published rates, listed by version and year, against the loaded ones.
WITH published AS (
    SELECT 'V24' AS model_version, unnest(range(2018, 2026))::INT AS payment_year,
           unnest([1.015, 1.038, 1.069, 1.097, 1.118, 1.127, 1.146, 1.153]) AS normalization,
           unnest([1, 1, 1, 1, 1, 1, 0.67, 0.33]) AS blend
    UNION ALL
    SELECT 'V28', unnest(range(2024, 2028))::INT, unnest([1.015, 1.045, 1.067, 1.079]), unnest([0.33, 0.67, 1, 1])
), loaded AS (
    SELECT model_version, payment_year, count(*) AS copies,
           any_value([normalization_factor, coding_adjustment, blend_weight]) AS rates
    FROM model_factors WHERE factor_type = 'Adjustment' GROUP BY ALL
)
SELECT model_version, payment_year, ['normalization_factor', 'coding_adjustment', 'blend_weight'][slot] AS measure,
       if(blend IS NULL, NULL, [normalization, 0.059, blend][slot])::DOUBLE AS expected,
       if(copies = 1, rates[slot], NULL) AS actual,
       CASE WHEN copies > 1 THEN 'duplicate' WHEN blend IS NULL THEN 'unexpected' WHEN copies IS NULL THEN 'missing'
            WHEN actual IS NULL OR abs(actual - expected) > 1e-6 THEN 'changed' ELSE 'ok' END AS status
FROM (SELECT *, unnest([1, 2, 3]) AS slot FROM published FULL JOIN loaded USING (model_version, payment_year))
