-- Each year's raw score and diseases against those of the year before.
-- uses: year_end_raw_scores, disease_factors, year_ends
WITH diseases AS (
    SELECT person_id, payer, data_source, model_version, payment_year, hcc_code,
           ifnull(coefficient, 0)::DECIMAL(18, 3) AS amount
    FROM disease_factors NATURAL JOIN year_ends
), moves AS (
    SELECT person_id, payer, data_source, model_version, payment_year,
           string_agg(hcc_code, ',' ORDER BY hcc_code) FILTER (b.amount IS NULL) AS added,
           string_agg(hcc_code, ',' ORDER BY hcc_code) FILTER (a.amount IS NULL) AS dropped,
           sum(a.amount) FILTER (b.amount IS NULL) AS gain, sum(b.amount) FILTER (a.amount IS NULL) AS loss
    FROM diseases a
    FULL JOIN (SELECT * REPLACE (payment_year + 1 AS payment_year) FROM diseases) b
        USING (person_id, payer, data_source, model_version, payment_year, hcc_code)
    GROUP BY ALL
)
SELECT person_id, payer, data_source, model_version, payment_year,
       (ifnull(a.raw, 0) - ifnull(b.raw, 0))::DECIMAL(18, 3) AS raw_change,
       ifnull(added, '') AS added_hccs, ifnull(dropped, '') AS dropped_hccs,
       ifnull(gain, 0)::DECIMAL(18, 3) AS added_value, ifnull(loss, 0)::DECIMAL(18, 3) AS dropped_value,
       (raw_change - added_value + dropped_value)::DECIMAL(18, 3) AS other_change
FROM year_end_raw_scores a
JOIN (SELECT * REPLACE (payment_year + 1 AS payment_year) FROM year_end_raw_scores) b
    USING (person_id, payer, data_source, model_version, payment_year)
LEFT JOIN moves USING (person_id, payer, data_source, model_version, payment_year)
