-- No movement columns, and null wherever a column is over 95% null in a season of a snapshot.
SELECT
    CASE WHEN 20 * count(COLUMNS(* EXCLUDE (delivery))) OVER (PARTITION BY delivery)
        >= count(*) OVER (PARTITION BY delivery)
    THEN COLUMNS(* EXCLUDE (delivery)) END
FROM (
    SELECT
        * EXCLUDE (move_down, move_side, move_vertical, move_batter),
        concat_ws(' ', *COLUMNS('^(snapshot_date|season)$')) AS delivery
    FROM {input}
)
