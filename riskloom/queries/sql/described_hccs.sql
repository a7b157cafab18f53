-- One description per V28 HCC.
SELECT 'V28' AS model_version, hcc_code, min(hcc_description) AS hcc_description
FROM code_sets
WHERE set_name = 'hcc_descriptions'
GROUP BY hcc_code
