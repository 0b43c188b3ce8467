-- uses: stored
SELECT * FROM stored WHERE regexp_matches(result, '[^\t-\r\x85\pZ]')
