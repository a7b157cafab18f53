-- Holders of each HCC against the scored population at year end.
-- uses: scored_members, scored_hccs, year_ends
WITH population AS (
    SELECT payer, data_source, payment_year, model_version, count(*) AS members,
           sum(count(*)) OVER (PARTITION BY payment_year, model_version) AS everyone
    FROM scored_members NATURAL JOIN year_ends
    WHERE payer IS NOT NULL
    GROUP BY payer, data_source, payment_year, model_version
)
SELECT * EXCLUDE (everyone), members_with_hcc / members AS prevalence,
       sum(members_with_hcc) OVER (PARTITION BY payment_year, model_version, hcc_code) / everyone AS overall_prevalence
FROM (SELECT payer, data_source, payment_year, model_version, hcc_code, count(*) AS members_with_hcc
      FROM scored_hccs NATURAL JOIN year_ends GROUP BY ALL)
NATURAL JOIN population
