-- Disease coefficients, each tested for another HCC of the same group, segment and price.
-- uses: ranked_hccs
WITH listed AS (
    SELECT DISTINCT model_version, hcc_code, ifnull(listed_group, 'no hierarchy') AS hcc_hierarchy_group,
           ifnull(listed_rank, 1) AS hcc_hierarchy_group_rank,
           coalesce(MAP {'ESRD': 'ESRD', 'New': 'E'}[enrollment_status], MAP {'Yes': 'INS'}[institutional_status],
                    coalesce(MAP {'No': 'CN'}[medicaid_status], MAP {'Full': 'CF', 'Partial': 'CP'}[dual_status])
                        || MAP {'Aged': 'A', 'Disabled': 'D'}[orec]) AS risk_model_code,
           coefficient
    FROM model_factors LEFT JOIN ranked_hccs USING (model_version, hcc_code)
    WHERE factor_type = 'Disease'
)
SELECT *, EXISTS (SELECT 1 FROM listed b
                  WHERE b.hcc_code <> a.hcc_code AND b.coefficient = a.coefficient
                    AND b.model_version = a.model_version AND b.risk_model_code = a.risk_model_code
                    AND b.hcc_hierarchy_group = a.hcc_hierarchy_group) AS has_equivalent
FROM listed a
