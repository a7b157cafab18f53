-- Which attributes were assumed.
-- uses: member_enrollment
SELECT person_id, payer, data_source, payment_year, collection_start_date, collection_end_date,
       enrollment_status_default,
       dual_status_code IS NULL AS medicaid_dual_status_default,
       if(original_reason_entitlement_code IS NULL, coalesce(medicare_status_code, '31') = '31',
          original_reason_entitlement_code = '2') AS orec_default,
       enrollment_status <> 'Institutional' AND long_term_institutional_flag IS NULL AS institutional_status_default
FROM member_enrollment
