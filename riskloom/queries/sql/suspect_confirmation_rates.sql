-- Each suspect case against all codings of its person and HCC.
-- uses: hcc_evidence
WITH starts AS (
    SELECT person_id, data_source, reason, hcc_code, min(recorded_date) AS start_date
    FROM hcc_evidence WHERE hcc_type = 'suspect' AND model_version = 'V28' AND recorded_date IS NOT NULL GROUP BY ALL
), outcomes AS (
    SELECT s.*, ifnull(bool_or(recorded_date <= start_date), false) AS was_coded,
           min(recorded_date - start_date) FILTER (recorded_date - start_date BETWEEN 1 AND 365) AS wait
    FROM starts s
    NATURAL LEFT JOIN (SELECT person_id, data_source, hcc_code, recorded_date FROM hcc_evidence
                       WHERE hcc_type = 'coded' AND model_version = 'V28' AND eligible_claim_flag = 1)
    GROUP BY ALL
)
SELECT data_source, reason, hcc_code, year(start_date)::INT AS suspect_year, count(*) AS cases,
       count(*) FILTER (was_coded) AS already_coded, count(wait) FILTER (NOT was_coded) AS confirmed,
       avg((wait IS NOT NULL)::INT) FILTER (NOT was_coded) AS confirmation_rate,
       avg(wait) FILTER (NOT was_coded) AS mean_days
FROM outcomes
GROUP BY ALL
