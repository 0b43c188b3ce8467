-- uses: stored
SELECT * EXCLUDE (
    rk, player, team, game_date, opponent, move_down, move_side, move_vertical, move_batter
)
FROM stored
