-- uses: csv_records, well_formed, named, blanked, tracked, measured, processed
SELECT * FROM processed WHERE starts_with(export_name, 'plays_') AND ends_with(export_name, '.csv')
