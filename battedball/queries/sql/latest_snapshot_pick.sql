-- uses: exports
SELECT * FROM exports
