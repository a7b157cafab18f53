-- Filtration results that are a plain number once an '@' or the unit is removed.
-- uses: staged_lab_results, concept_codes
WITH reports AS (
    SELECT DISTINCT person_id, payer, data_source, code_type, code, result_datetime, result AS text
    FROM staged_lab_results JOIN concept_codes USING (code_type, code)
    WHERE concept = 'estimated glomerular filtration rate'
      AND status NOT ILIKE 'cancelled' AND status NOT ILIKE 'entered-in-error'
), stripped AS (
    SELECT *, CASE WHEN regexp_matches(text, '[<>]|unsatisfactory specimen') THEN NULL
                   WHEN '@' IN text THEN trim(replace(text, '@', ''), ' ')
                   WHEN 'mL/min/1.73m2' IN text THEN trim(replace(text, 'mL/min/1.73m2', ''), ' ')
                   ELSE text END AS bare
    FROM reports
)
SELECT person_id, payer, data_source, code_type, code,
       make_timestamp(epoch_us(result_datetime))::DATE AS result_date, try_cast(bare AS DECIMAL(28, 6)) AS result
FROM stripped
WHERE regexp_full_match(bare, '[+-]?([0-9]{1,21}|[0-9]{0,21}[.][0-9]+)')
