-- uses: stored, blanked, filled
SELECT
    season,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS blank_count,
    blank_count / row_count AS blank_share,
    CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN starts_with(column_name, 'move_') THEN 'unwanted'
        WHEN 20 * count(cell) < row_count THEN 'sparse'
        ELSE 'kept'
    END AS verdict
FROM filled UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ball_id, season))))
GROUP BY season, column_name
