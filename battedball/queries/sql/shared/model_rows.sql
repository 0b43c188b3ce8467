-- uses: usable_rows
SELECT * FROM usable_rows QUALIFY count(*) OVER (PARTITION BY result) >= 5
