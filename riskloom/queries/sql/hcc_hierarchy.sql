-- Each present HCC is replaced by its lowest-numbered present superior.
-- uses: hcc_mapping
WITH present AS (
    SELECT DISTINCT * EXCLUDE (condition_code) FROM hcc_mapping
), overrides AS (
    SELECT person_id, payer, data_source, collection_end_date, model_version, c.hccs_to_exclude AS milder,
           arg_min(hcc_code, try_cast(hcc_code AS HUGEINT)) AS winner
    FROM present JOIN code_sets c USING (model_version, hcc_code)
    WHERE c.set_name = 'hierarchy_pairs' AND hcc_code SIMILAR TO '[0-9]+'
    GROUP BY ALL
)
SELECT DISTINCT person_id, payer, data_source, model_version, payment_year, collection_start_date,
       collection_end_date, coalesce(winner, milder) AS hcc_code
FROM (SELECT * RENAME (hcc_code AS milder) FROM present)
LEFT JOIN overrides USING (person_id, payer, data_source, collection_end_date, model_version, milder)
