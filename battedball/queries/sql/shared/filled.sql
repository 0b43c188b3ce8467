-- The rows that have at least one cell.
SELECT * FROM {input}
WHERE list_count([*COLUMNS(lambda c: c NOT SIMILAR TO '.*_id|row_no|snapshot_date|season')]) > 0
