-- The hierarchy groups of each HCC.
SELECT model_version, hcc_code, hcc_hierarchy_group AS listed_group, hcc_hierarchy_group_rank AS listed_rank
FROM code_sets
WHERE set_name = 'hierarchy_flat'
