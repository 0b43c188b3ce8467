-- uses: stored, blanked, filled
WITH sparse AS (
    SELECT season, list(name) AS names
    FROM (
        SELECT season, name
        FROM filled UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (ball_id, season))))
        GROUP BY season, name
        HAVING 20 * count(cell) < count(*)
    )
    GROUP BY season
)
SELECT
    CASE WHEN list_contains(names, alias(COLUMNS(* EXCLUDE (names)))) IS NOT TRUE
    THEN COLUMNS(* EXCLUDE (names)) END
FROM (SELECT * FROM stored LEFT JOIN sparse USING (season))
