-- uses: selections
SELECT * FROM selections
