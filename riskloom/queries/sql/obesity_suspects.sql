-- Body mass readings with each qualifying condition of the same person id and year, or alone from 40.
-- uses: numeric_observations, prepared_conditions, concept_codes
WITH readings AS (
    SELECT person_id, data_source, observation_date, result
    FROM numeric_observations JOIN concept_codes USING (code_type, code)
    WHERE concept = 'bmi'
)
SELECT person_id, c.payer, r.data_source, '48' AS hcc_code, result, code AS condition_code,
       recorded_date AS condition_date,
       format('BMI result {} with {}({} on {})', result::VARCHAR, concept_name, code, recorded_date)
           AS contributing_factor,
       observation_date AS suspect_date
FROM prepared_conditions c JOIN concept_codes USING (code_type, code) JOIN readings r USING (person_id)
WHERE year(recorded_date) = year(observation_date)
  AND ((concept = 'obstructive sleep apnea' AND result >= 30)
       OR (concept IN ('diabetes', 'essential hypertension') AND result >= 35))
UNION
SELECT person_id, 'clinical source', data_source, '48', result, NULL, NULL, 'BMI result ' || result, observation_date
FROM readings
WHERE result >= 40
