-- uses: winners
SELECT * FROM winners
