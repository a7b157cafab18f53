-- Observations whose whole result text is a plain number.
-- uses: staged_observations
SELECT * EXCLUDE (payer) REPLACE (try_cast(o.result AS DECIMAL(28, 6)) AS result)
FROM staged_observations o
WHERE regexp_full_match(o.result, '[+-]?([0-9]{1,21}|[0-9]{0,21}[.][0-9]+)')
