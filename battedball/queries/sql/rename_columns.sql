-- uses: header_probes, named
SELECT header, column_name, page_count
FROM header_probes
LEFT JOIN (
    SELECT header, column_name
    FROM named UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (header, page_count))))
) USING (header)
