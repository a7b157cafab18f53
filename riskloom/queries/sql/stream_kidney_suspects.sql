-- The stream ends with the suspects of the batch rule.
-- uses: kidney_lab_suspects
SELECT * FROM kidney_lab_suspects
