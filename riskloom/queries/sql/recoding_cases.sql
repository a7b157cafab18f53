-- The chronic V28 HCCs whose coding a year later is predicted, with the outcome.
-- uses: recapturable_hccs, recapture_eligible_members
WITH coded AS (
    SELECT person_id, payer, data_source, hcc_code, collection_year, count(DISTINCT recorded_date) AS visits
    FROM recapturable_hccs WHERE model_version = 'V28' AND hcc_type = 'coded' GROUP BY ALL
)
SELECT coded.*, later_visits IS NOT NULL AS recoded
FROM coded
NATURAL JOIN (SELECT * REPLACE (collection_year - 1 AS collection_year) FROM recapture_eligible_members)
NATURAL LEFT JOIN (SELECT * REPLACE (collection_year - 1 AS collection_year) RENAME (visits AS later_visits) FROM coded)
