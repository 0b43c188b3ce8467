-- uses: stored, blanked, tracked, measured, processed
SELECT * FROM processed
