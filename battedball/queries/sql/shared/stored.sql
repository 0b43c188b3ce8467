SELECT * EXCLUDE (landed_at) FROM balls_in_play
