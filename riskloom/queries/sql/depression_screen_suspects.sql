-- The highest of each person's three latest screenings, if it is 15 or more.
-- uses: numeric_observations, concept_codes
WITH latest AS (
    SELECT *
    FROM numeric_observations
    SEMI JOIN (FROM concept_codes WHERE concept = 'depression assessment (phq-9)') USING (code_type, code)
    QUALIFY row_number() OVER (PARTITION BY person_id, data_source
                               ORDER BY observation_date DESC NULLS LAST, result DESC) < 4
)
SELECT person_id, 'clinical source' AS payer, data_source, '155' AS hcc_code, result,
       format('PHQ-9 result {} on {}', result::VARCHAR, observation_date) AS contributing_factor,
       observation_date AS suspect_date
FROM latest
QUALIFY row_number() OVER (PARTITION BY person_id, data_source
                           ORDER BY result DESC, observation_date DESC NULLS LAST) = 1 AND result >= 15
