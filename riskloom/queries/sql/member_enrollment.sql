-- The governing span of each member and payment year, repeated for the year's periods.
-- uses: counting_spans, coverage_islands, collection_periods
WITH governing AS (
    SELECT DISTINCT ON (person_id, payer, data_source, payment_year) *
    FROM counting_spans
    ORDER BY enrollment_end_date DESC NULLS FIRST, enrollment_start_date DESC, original_reason_entitlement_code,
             dual_status_code, medicare_status_code, enrollment_status, long_term_institutional_flag,
             institutional_snp_flag
), coverage AS (
    SELECT person_id, payer, data_source, payment_year, sum(coverage_months) AS covered
    FROM coverage_islands GROUP BY ALL
)
SELECT person_id, payer, data_source, payment_year, collection_start_date, collection_end_date, sex,
       floor((make_date(payment_year, 2, 1) - birth_date) / 365.25)::INT AS age,
       original_reason_entitlement_code, dual_status_code, medicare_status_code,
       long_term_institutional_flag, institutional_snp_flag,
       coalesce(g.enrollment_status, if(covered >= month(collection_end_date), 'Continuing', 'New'))
           AS enrollment_status,
       g.enrollment_status IS NULL AND payer IS NULL AS enrollment_status_default
FROM governing g
JOIN patients USING (person_id, data_source)
JOIN collection_periods USING (payment_year)
LEFT JOIN coverage USING (person_id, payer, data_source, payment_year)
WHERE birth_date IS NOT NULL
