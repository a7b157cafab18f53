-- The member-years that the cost model is fitted to.
-- uses: scored_members, hcc_hierarchy, member_months_by_year, claim_line_upsert
SELECT list_append(hccs, gender || ' ' || age_group) AS terms, member_months / 12 AS weight,
       least(greatest(ifnull(paid, 0) / weight, 0), 100000) AS cost
FROM scored_members
NATURAL JOIN (SELECT * RENAME (calendar_year AS payment_year) FROM member_months_by_year)
NATURAL LEFT JOIN (SELECT person_id, payer, data_source, year(claim_end_date) AS payment_year, sum(paid_amount) AS paid
                   FROM claim_line_upsert GROUP BY ALL)
NATURAL LEFT JOIN (SELECT * EXCLUDE (hcc_code), list('HCC ' || hcc_code) AS hccs FROM hcc_hierarchy GROUP BY ALL)
WHERE model_version = 'V28' AND enrollment_status = 'Continuing' AND collection_end_date IN ('2023-12-31', '2024-12-31')
