-- The rows without the untracked marker in a cell that matters.
SELECT * FROM {input}
WHERE NOT list_contains([
    result, pitch_type, pitch_velocity, perceived_velocity, spin_rate, vertical_release,
    horizontal_release, extension, arm_angle, px, pz, bat_speed, swing_length,
    ev, adj_ev, launch_angle, hit_distance, xwoba
], '--')
