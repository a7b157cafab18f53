-- Scoring attributes.
-- uses: member_enrollment
WITH coded AS (
    SELECT *, original_reason_entitlement_code AS entitlement,
           CASE WHEN dual_status_code IN ('02', '04', '08') THEN 'Full'
                WHEN dual_status_code IN ('01', '03', '05', '06') THEN 'Partial' ELSE 'Non' END AS dual_status,
           CASE WHEN age >= 95 THEN '>=95' WHEN age >= 90 THEN '90-94' WHEN age >= 85 THEN '85-89'
                WHEN age >= 80 THEN '80-84' WHEN age >= 75 THEN '75-79' WHEN age >= 70 THEN '70-74'
                WHEN age >= 65 THEN '65-69' WHEN age >= 60 THEN '60-64' WHEN age >= 55 THEN '55-59'
                WHEN age >= 45 THEN '45-54' WHEN age >= 35 THEN '35-44' WHEN age >= 0 THEN '0-34' END AS band
    FROM member_enrollment
)
SELECT person_id, payer, data_source, payment_year, collection_start_date, collection_end_date, enrollment_status,
       MAP {'female': 'Female', 'male': 'Male'}[sex] AS gender,
       CASE WHEN enrollment_status <> 'New' THEN band
            WHEN band = '65-69' THEN age::VARCHAR
            WHEN age = 64 AND (entitlement IS NULL OR entitlement = '0') THEN '65' ELSE band END AS age_group,
       if(dual_status = 'Non', 'No', 'Yes') AS medicaid_status,
       dual_status,
       CASE WHEN entitlement = '0' OR (entitlement IS NULL AND medicare_status_code IN ('10', '11', '31')) THEN 'Aged'
            WHEN entitlement IN ('1', '2', '3')
              OR (entitlement IS NULL AND (medicare_status_code IS NULL OR medicare_status_code IN ('20', '21')))
            THEN if(age < 65, 'Disabled', 'Aged') END AS orec,
       if(enrollment_status = 'Institutional' OR long_term_institutional_flag = 1, 'Yes', 'No')
           AS institutional_status,
       if(age >= 65 AND (entitlement = '1' OR (entitlement IS NULL AND medicare_status_code IN ('20', '21'))),
          'Yes', 'No') AS originally_disabled_flag,
       institutional_snp_flag
FROM coded
