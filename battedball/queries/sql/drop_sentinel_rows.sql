-- uses: stored, tracked
SELECT * FROM tracked
