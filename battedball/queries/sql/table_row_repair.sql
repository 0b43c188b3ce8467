-- uses: repaired
SELECT
    page_id, row_no, header_count, cell_count, verdict,
    CASE WHEN verdict IN ('trimmed', 'intact') THEN cells_left END AS cells
FROM repaired
