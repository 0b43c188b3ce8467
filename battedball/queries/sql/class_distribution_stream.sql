-- uses: usable_rows
SELECT
    season,
    result AS outcome,
    count(*) AS row_count,
    favg(bat_speed) AS mean_bat_speed,
    favg(swing_length) AS mean_swing_length,
    max(landed_at) AS last_landed_at
FROM usable_rows JOIN (SELECT ball_id, landed_at FROM balls_in_play) USING (ball_id)
GROUP BY season, result
