-- uses: stored
SELECT ball_id, season, nullif(COLUMNS(* EXCLUDE (ball_id, season)), '') FROM stored
