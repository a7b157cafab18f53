-- The resolved gaps that nothing outranks.
-- uses: gap_resolution
SELECT * EXCLUDE (hcc_hierarchy_group, hcc_hierarchy_group_rank, filtered_by_hierarchy_flag)
FROM gap_resolution
WHERE filtered_by_hierarchy_flag = 0
