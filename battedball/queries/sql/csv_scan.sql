-- uses: csv_records, named
SELECT * EXCLUDE (export_name) FROM named
