-- The last period of each payment year.
-- uses: collection_periods
SELECT payment_year, max(collection_end_date) AS collection_end_date FROM collection_periods GROUP BY ALL
