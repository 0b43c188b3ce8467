-- uses: kept_rows, named
SELECT * FROM named
