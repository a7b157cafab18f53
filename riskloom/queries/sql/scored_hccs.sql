-- Scored members with each of their paid HCCs.
-- uses: scored_members, hcc_hierarchy
SELECT m.*, h.hcc_code
FROM scored_members m
JOIN hcc_hierarchy h USING (person_id, payer, data_source, collection_end_date, model_version)
