-- Conditions outside SNOMED as they are, and SNOMED conditions through the default map rules.
SELECT person_id, payer, data_source, claim_id, recorded_date, condition_type,
       lower(code_system) AS code_type, normalized_code AS code
FROM diagnoses
WHERE lower(code_system) <> 'snomed-ct'
UNION
SELECT person_id, payer, data_source, claim_id, recorded_date, condition_type, 'icd-10-cm', map_target
FROM diagnoses d JOIN code_sets ON referenced_component_id = normalized_code
WHERE lower(d.code_system) = 'snomed-ct' AND set_name = 'snomed_map' AND map_group = '1'
  AND lower(map_rule) IN ('true', 'otherwise true')
