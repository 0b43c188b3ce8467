-- uses: extracted
SELECT page_id, row_no, headers, cells FROM extracted
