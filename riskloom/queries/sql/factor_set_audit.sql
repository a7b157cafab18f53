-- The sizes of the complete coefficient sets against the loaded ones.
SELECT factor_type, expected_rows::BIGINT AS expected_rows, institutional::BIGINT AS expected_institutional_rows,
       count(model_version) AS row_count, count(*) FILTER (institutional_status = 'Yes') AS institutional_rows,
       [row_count, institutional_rows] = [expected_rows, institutional] AS inventory_ok,
       count(*) FILTER (institutional_status = 'Yes' AND enrollment_status IS DISTINCT FROM 'Institutional')
           AS inconsistent_rows,
       count(*) FILTER (factor_type = 'Demographic' AND enrollment_status = 'New' AND orec = 'Disabled'
                        AND age_group IN ('0-34', '35-44', '45-54', '55-59', '60-64') AND ifnull(coefficient, 0) = 0)
           AS zero_coefficient_rows
FROM (VALUES ('Demographic', 848, 48), ('Disabled Interaction', 40, 40), ('Disease', 1369, 178),
             ('Disease Interaction', 961, 103), ('Enrollment Interaction', 14, 2), ('HCC Count', 73, 1))
     complete(factor_type, expected_rows, institutional)
LEFT JOIN model_factors USING (factor_type)
GROUP BY factor_type, expected_rows, institutional
