-- The cells of each row, picked by its headers.
SELECT
    * EXCLUDE (headers, cells, h),
    cells[list_position(h, 'Rk.')] AS rk,
    cells[list_position(h, 'Player')] AS player,
    cells[list_position(h, 'Team')] AS team,
    cells[list_position(h, 'Game Date')] AS game_date,
    cells[list_position(h, 'Vs.')] AS opponent,
    cells[list_position(h, 'Result')] AS result,
    cells[list_position(h, 'Pitch Type')] AS pitch_type,
    cells[list_position(h, 'Pitch (MPH)')] AS pitch_velocity,
    cells[list_position(h, 'Perceived Velocity')] AS perceived_velocity,
    cells[list_position(h, 'Spin Rate (RPM)')] AS spin_rate,
    cells[list_position(h, 'Vertical Release Pt (ft)')] AS vertical_release,
    cells[list_position(h, 'Horizontal Release Pt (ft)')] AS horizontal_release,
    cells[list_position(h, 'Extension (ft)')] AS extension,
    cells[list_position(h, 'Arm Angle')] AS arm_angle,
    cells[list_position(h, 'PX (ft)')] AS px,
    cells[list_position(h, 'PZ (ft)')] AS pz,
    cells[list_position(h, 'Bat Speed')] AS bat_speed,
    cells[list_position(h, 'Swing Length (ft)')] AS swing_length,
    cells[list_position(h, 'EV (MPH)')] AS ev,
    cells[list_position(h, 'Adj. EV (MPH)')] AS adj_ev,
    cells[list_position(h, 'LA (°)')] AS launch_angle,
    cells[list_position(h, 'Dist (ft)')] AS hit_distance,
    cells[list_position(h, 'xwOBA')] AS xwoba,
    cells[list_position(h, 'Downward Movement w/ Gravity (in)')] AS move_down,
    cells[list_position(h, 'Glove/Arm-Side Movement (in)')] AS move_side,
    cells[list_position(h, 'Vertical Movement w/o Gravity (in)')] AS move_vertical,
    cells[list_position(h, 'Movement Toward/Away from Batter (in)')] AS move_batter,
    cells[list_position(h, 'Notes')] AS notes
FROM (
    SELECT *, list_transform(headers, lambda text: replace(text, chr(160), ' ')) AS h FROM {input}
)
