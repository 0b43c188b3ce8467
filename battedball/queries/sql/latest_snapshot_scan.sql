-- uses: exports, csv_records, well_formed, named
SELECT * FROM named WHERE export_name = (SELECT export_name FROM exports WHERE chosen)
