-- The latest diabetes and the latest early kidney disease of a member, if they share a year.
-- uses: prepared_conditions, concept_codes
WITH latest AS (
    SELECT *, year(recorded_date) AS recorded_year, format('{} ({}) on {}', concept_name, code, recorded_date) AS text
    FROM prepared_conditions JOIN concept_codes USING (code_type, code)
    WHERE concept IN ('diabetes', 'chronic kidney disease, stage 1', 'chronic kidney disease, stage 2')
    QUALIFY row_number() OVER (PARTITION BY person_id, payer, data_source, concept = 'diabetes'
                               ORDER BY recorded_date DESC NULLS LAST, code DESC, concept_name) = 1
)
SELECT person_id, payer, data_source, '37' AS hcc_code, d.code AS diabetes_code, k.code AS kidney_code,
       k.recorded_date AS kidney_date, d.text || ' and ' || k.text AS contributing_factor,
       d.recorded_date AS suspect_date
FROM latest d JOIN latest k USING (person_id, payer, data_source, recorded_year)
WHERE d.concept = 'diabetes' AND k.concept <> 'diabetes'
