-- uses: stored, blanked, filled
SELECT * FROM stored SEMI JOIN filled USING (ball_id)
