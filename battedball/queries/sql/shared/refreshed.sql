-- uses: kept_rows, recent, named, blanked, filled, cleaned, tracked, measured, processed
SELECT * FROM processed
