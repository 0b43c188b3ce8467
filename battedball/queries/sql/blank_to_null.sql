-- uses: stored, blanked
SELECT * FROM blanked
