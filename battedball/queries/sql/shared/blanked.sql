-- Null for every cell that is empty or only white space.
SELECT
    COLUMNS(lambda c: c SIMILAR TO '.*_id|row_no|export_.*|snapshot_date|season'),
    nullif(regexp_extract(
        COLUMNS(lambda c: c NOT SIMILAR TO '.*_id|row_no|export_.*|snapshot_date|season'),
        '(?s)^.*[^\t-\r\x85\pZ].*$'
    ), '')
FROM {input}
