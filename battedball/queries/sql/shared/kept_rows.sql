-- uses: repaired
SELECT page_id, row_no, snapshot_date, season, headers, cells_left AS cells
FROM repaired
WHERE verdict IN ('trimmed', 'intact')
