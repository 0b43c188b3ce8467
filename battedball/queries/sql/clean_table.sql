-- uses: stored, blanked, filled, cleaned
SELECT * FROM cleaned
