-- The highest result since the last one that is at least 90 days older than the newest.
-- uses: egfr_results
WITH starts AS (
    SELECT person_id, data_source, max(result_date) AS since
    FROM (FROM egfr_results QUALIFY max(result_date) OVER (PARTITION BY person_id, data_source) - result_date >= 90)
    GROUP BY ALL
), highest AS (
    SELECT DISTINCT ON (person_id, data_source) *
    FROM egfr_results JOIN starts USING (person_id, data_source)
    WHERE result_date >= since
    ORDER BY result DESC, result_date DESC, code
)
SELECT person_id, payer, data_source, hcc_code, code AS lab_code, result,
       format('eGFR ({}) result {} on {}', code, result::VARCHAR, result_date) AS contributing_factor,
       result_date AS suspect_date
FROM highest
JOIN (VALUES ('326', 0), ('327', 15), ('328', 30), ('329', 45)) bands(hcc_code, low) ON result - low BETWEEN 0 AND 14
