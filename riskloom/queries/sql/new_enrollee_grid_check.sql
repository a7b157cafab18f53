-- Each of the 80 cells looks up its disabled and its aged row.
WITH cells AS (
    SELECT *, [model_version, plan_segment, gender, age_group, medicaid_status, NULL, NULL]::VARCHAR AS cell
    FROM (VALUES ('V24'), ('V28')) versions(model_version),
         (VALUES (NULL), ('C-SNP')) segments(plan_segment),
         (VALUES ('Female'), ('Male')) genders(gender),
         (VALUES ('0-34'), ('35-44'), ('45-54'), ('55-59'), ('60-64')) ages(age_group),
         (VALUES ('No'), ('Yes')) medicaid(medicaid_status)
), candidates AS (
    SELECT model_version, plan_segment, gender, age_group, medicaid_status, coefficient,
           if(orec = 'Aged', 'aged_counterpart', 'disabled_row') AS side,
           [model_version, plan_segment, gender, age_group, medicaid_status, dual_status,
            institutional_status]::VARCHAR AS cell
    FROM model_factors
    WHERE factor_type = 'Demographic' AND enrollment_status = 'New' AND orec IN ('Disabled', 'Aged')
      AND age_group IN (SELECT age_group FROM cells)
)
SELECT CASE WHEN d.side IS NULL THEN 'missing_disabled_row' WHEN a.side IS NULL THEN 'missing_aged_counterpart'
            WHEN d.coefficient IS NULL THEN 'null_disabled_coefficient'
            WHEN a.coefficient IS NULL THEN 'null_aged_coefficient'
            WHEN d.coefficient = 0 THEN 'zero_disabled_coefficient'
            WHEN abs(d.coefficient - a.coefficient) > 1e-6 THEN 'coefficient_mismatch' END AS failure_type,
       c.* EXCLUDE (cell)
FROM cells c
LEFT JOIN candidates d ON d.cell = c.cell AND d.side = 'disabled_row'
LEFT JOIN candidates a ON a.cell = c.cell AND a.side = 'aged_counterpart'
WHERE failure_type IS NOT NULL
UNION ALL BY NAME
SELECT 'unexpected_' || side AS failure_type, * EXCLUDE (coefficient, side, cell)
FROM candidates ANTI JOIN cells USING (cell)
UNION ALL BY NAME
SELECT wanted || '_cardinality_not_80' AS failure_type
FROM (VALUES ('disabled_row'), ('aged_counterpart')) sides(wanted)
WHERE (SELECT count(*) FROM candidates WHERE side = wanted) <> 80
