-- uses: usable_rows
SELECT * FROM usable_rows
