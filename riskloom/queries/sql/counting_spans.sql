-- Each span with every payment year whose two-year window it touches.
-- uses: staged_eligibility, year_ends
SELECT s.*, y.payment_year
FROM staged_eligibility s
JOIN year_ends y
  ON s.enrollment_start_date <= make_date(y.payment_year, 12, 31)
 AND coalesce(s.enrollment_end_date >= make_date(y.payment_year - 1, 1, 1), true)
