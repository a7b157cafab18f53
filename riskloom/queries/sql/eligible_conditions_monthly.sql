-- Line diagnoses in every period of their payment year that ends on or after their date.
-- uses: line_diagnoses, collection_periods
SELECT DISTINCT person_id, payer, data_source, claim_id, claim_line_number, condition_code,
       payment_year, collection_start_date, collection_end_date
FROM line_diagnoses JOIN collection_periods USING (payment_year)
WHERE condition_date <= collection_end_date
