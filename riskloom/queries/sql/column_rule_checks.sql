-- The nine column tests.
-- uses: member_demographics
WITH chronic AS (
    FROM code_sets WHERE set_name = 'chronic_hccs'
), counted(relation_name, column_name, rule_name, checked_rows, failing_rows) AS (
    SELECT 'patients', 'birth_date', 'not_null', count(*), count(*) - count(birth_date) FROM patients
    UNION ALL
    SELECT 'member_demographics', 'person_id', 'not_null', count(*), count(*) - count(person_id)
    FROM member_demographics
    UNION ALL
    SELECT 'member_demographics', 'age_group', 'not_null', count(*), count(*) - count(age_group)
    FROM member_demographics
    UNION ALL
    SELECT 'chronic_hccs', 'hcc_code', 'not_null', count(*), count(*) - count(hcc_code) FROM chronic
    UNION ALL
    SELECT 'chronic_hccs', 'model_version', 'not_null', count(*), count(*) - count(model_version) FROM chronic
    UNION ALL
    SELECT 'chronic_hccs', 'chronic_flag', 'not_null', count(*), count(*) - count(chronic_flag) FROM chronic
    UNION ALL
    SELECT 'chronic_hccs', 'chronic_flag', 'accepted_values', count(*), count(nullif(chronic_flag, 1)) FROM chronic
    UNION ALL
    SELECT 'supplied_hccs', 'hcc_type', 'accepted_values', count(*),
           count(*) FILTER (hcc_type NOT IN ('coded', 'captured', 'suspect')) FROM supplied_hccs
    UNION ALL
    SELECT 'supplied_hccs', 'hcc_source', 'accepted_values', count(*),
           count(*) FILTER (hcc_source NOT IN ('payer', 'clinical')) FROM supplied_hccs
)
SELECT *, if(failing_rows = 0, 'pass', if(column_name IN ('birth_date', 'age_group'), 'warn', 'error')) AS outcome
FROM counted
