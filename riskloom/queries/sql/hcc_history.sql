-- Dates per member and HCC, joined back to each code; the join finds nothing for a null payer.
-- uses: condition_hccs
WITH dates AS (
    SELECT person_id, payer, data_source, model_version, hcc_code,
           min(recorded_date) AS first_recorded, max(recorded_date) AS last_recorded,
           max(recorded_date) FILTER (condition_type NOT ILIKE 'problem') AS last_billed,
           year(last_billed) IS NOT DISTINCT FROM 2026 AS current_year_billed
    FROM condition_hccs
    GROUP BY person_id, payer, data_source, model_version, hcc_code
)
SELECT DISTINCT person_id, payer, data_source, model_version, hcc_code, icd_10_cm_code, hcc_description,
       first_recorded, last_recorded, last_billed, current_year_billed,
       icd_10_cm_code || coalesce(' last billed on ' || last_billed, ' last recorded on ' || last_recorded,
                                  ' (missing recorded and billing dates) ') AS contributing_factor,
       coalesce(last_billed, last_recorded) AS suspect_date
FROM condition_hccs
LEFT JOIN dates USING (person_id, payer, data_source, model_version, hcc_code)
WHERE hcc_code IS NOT NULL
