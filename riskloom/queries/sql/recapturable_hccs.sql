-- Recapturable evidence, ranked within its member, year, version, group and suspect flag.
-- uses: hcc_evidence_enriched
SELECT * EXCLUDE (eligible_claim_flag),
       (payer IS NULL OR collection_year IS NULL OR suspect_hcc_flag IS NULL
        OR rank() OVER (PARTITION BY person_id, payer, data_source, collection_year, model_version,
                                     hcc_hierarchy_group, suspect_hcc_flag
                        ORDER BY hcc_hierarchy_group_rank) > 1)::INT AS filtered_by_hierarchy_flag
FROM hcc_evidence_enriched
WHERE recapturable_flag = 1
