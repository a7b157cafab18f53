-- All chains of overrides that visit no HCC twice, and the member-years that hold both ends.
-- uses: hcc_hierarchy, year_ends
WITH RECURSIVE links AS (
    SELECT DISTINCT model_version, hcc_code, hccs_to_exclude FROM code_sets
    WHERE set_name = 'hierarchy_pairs' AND model_version IS NOT NULL AND hcc_code <> hccs_to_exclude
), chains AS (
    SELECT model_version, [hcc_code, hccs_to_exclude] AS chain FROM links
    UNION ALL
    SELECT model_version, list_append(chain, hccs_to_exclude) FROM chains JOIN links USING (model_version)
    WHERE hcc_code = chain[-1] AND NOT list_contains(chain, hccs_to_exclude)
), held AS (
    FROM hcc_hierarchy NATURAL JOIN year_ends
)
SELECT model_version, upper_hcc, lower_hcc, distance, count(person_id) AS member_years
FROM (SELECT model_version, chain[1] AS upper_hcc, chain[-1] AS lower_hcc, (min(len(chain)) - 1)::INT AS distance
      FROM chains GROUP BY ALL)
NATURAL LEFT JOIN (FROM (SELECT * RENAME (hcc_code AS upper_hcc) FROM held)
                   NATURAL JOIN (SELECT * RENAME (hcc_code AS lower_hcc) FROM held))
GROUP BY ALL
