-- The codes of each clinical concept.
SELECT DISTINCT code_system AS code_type, code, concept_name, lower(concept_name) AS concept
FROM code_sets
WHERE set_name = 'clinical_concepts'
