-- uses: requests
SELECT * FROM requests
