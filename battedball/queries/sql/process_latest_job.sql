-- uses: exports, csv_records, well_formed, named, blanked, tracked, measured, processed
SELECT
    file_id,
    row_no,
    effective_at::DATE AS export_date,
    processed.* EXCLUDE (file_id, row_no, export_name, season)
FROM processed JOIN exports USING (export_name)
WHERE chosen
