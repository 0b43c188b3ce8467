"""Baseball domain constants: column names, display headers, category mappings and thresholds."""

SEED = 42

# Raw columns in table order, mapped to the headers used in result pages and CSV files.
DISPLAY_HEADERS = {
    "rk": "Rk.",
    "player": "Player",
    "team": "Team",
    "game_date": "Game Date",
    "opponent": "Vs.",
    "result": "Result",
    "pitch_type": "Pitch Type",
    "pitch_velocity": "Pitch (MPH)",
    "perceived_velocity": "Perceived Velocity",
    "spin_rate": "Spin Rate (RPM)",
    "vertical_release": "Vertical Release Pt (ft)",
    "horizontal_release": "Horizontal Release Pt (ft)",
    "extension": "Extension (ft)",
    "arm_angle": "Arm Angle",
    "px": "PX (ft)",
    "pz": "PZ (ft)",
    "bat_speed": "Bat Speed",
    "swing_length": "Swing Length (ft)",
    "ev": "EV (MPH)",
    "adj_ev": "Adj. EV (MPH)",
    "launch_angle": "LA (°)",
    "hit_distance": "Dist (ft)",
    "xwoba": "xwOBA",
    "move_down": "Downward Movement w/ Gravity (in)",
    "move_side": "Glove/Arm-Side Movement (in)",
    "move_vertical": "Vertical Movement w/o Gravity (in)",
    "move_batter": "Movement Toward/Away from Batter (in)",
    "notes": "Notes",
}
SEASON_HEADER = "Season"

RAW_COLUMNS = tuple(DISPLAY_HEADERS)
IDENTIFIER_COLUMNS = ("rk", "player", "team", "game_date", "opponent")
MEASUREMENT_COLUMNS = (
    "pitch_velocity",
    "perceived_velocity",
    "spin_rate",
    "vertical_release",
    "horizontal_release",
    "extension",
    "arm_angle",
    "px",
    "pz",
    "bat_speed",
    "swing_length",
)
# Measured after contact, so they would cause target leakage and must never be used as features.
POST_CONTACT_COLUMNS = ("ev", "adj_ev", "launch_angle", "hit_distance", "xwoba")
MOVEMENT_COLUMNS = ("move_down", "move_side", "move_vertical", "move_batter")
CLEAN_SOURCE_COLUMNS = tuple(
    column for column in RAW_COLUMNS if column not in MOVEMENT_COLUMNS
)

# Placeholder for a value the tracking system missed, and the columns where it invalidates a row.
UNTRACKED_MARKER = "--"
TRACKED_COLUMNS = ("result", "pitch_type", *MEASUREMENT_COLUMNS, *POST_CONTACT_COLUMNS)

FLAG_COLUMNS = ("inside_pitch", "high_pitch", "low_pitch")
NUMERIC_FEATURES = (
    *MEASUREMENT_COLUMNS,
    "swing_efficiency_ratio",
    "speed_differential",
)
CATEGORICAL_FEATURES = ("pitch_type", *FLAG_COLUMNS, "pitch_category")
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
PROCESSED_COLUMNS = (*FEATURES, "result", "result_original")

# Heights over the plate, in feet, beyond which a pitch counts as high or low.
HIGH_PITCH_THRESHOLD = 3.2
LOW_PITCH_THRESHOLD = 2.0

# Pitch types by category; unlisted types map to OTHER_PITCH.
PITCH_CATEGORIES = {
    "Fastball": (
        "2-Seam Fastball",
        "4-Seam Fastball",
        "Cutter",
        "Fastball",
        "Sinker",
        "Split-Finger",
    ),
    "Breaking": ("Curveball", "Knuckle Curve", "Slider", "Slurve", "Sweeper"),
    "Offspeed": ("Changeup", "Eephus", "Forkball"),
}
OTHER_PITCH = "Other"

# Results by outcome group; unlisted results pass through unchanged.
OUTCOME_GROUPS = {
    "Single": ("Single",),
    "Extra-Base Hit": ("Double", "Triple"),
    "Home Run": ("Home Run",),
    "Out": (
        "Double Play",
        "Field Error",
        "Field Out",
        "Fielder's Choice",
        "Fielder's Choice Out",
        "Force Out",
        "Grounded Into Double Play",
        "Sac Fly",
        "Sac Fly Double Play",
        "Triple Play",
    ),
}

# Values accepted by the request form: inclusive measurement ranges and supported pitch types.
REQUEST_RANGES = {
    "pitch_velocity": (70, 105),
    "perceived_velocity": (70, 105),
    "spin_rate": (1000, 3500),
    "vertical_release": (3, 7),
    "horizontal_release": (-3, 3),
    "extension": (5, 8),
    "arm_angle": (0, 90),
    "px": (-2, 2),
    "pz": (0.5, 5),
    "bat_speed": (60, 95),
    "swing_length": (4, 10),
}
SUPPORTED_PITCH_TYPES = (
    "4-Seam Fastball",
    "2-Seam Fastball",
    "Cutter",
    "Sinker",
    "Slider",
    "Curveball",
    "Changeup",
    "Sweeper",
    "Split-Finger",
)

SEASONS_PER_REFRESH = 3
MAX_BLANK_PERCENT = 95
MIN_CLASS_ROWS = 5
TEST_PERCENT = 20
IMPORTANCE_THRESHOLD = 0.9
EXPLANATION_SAMPLE_SIZE = 1000
PERMUTATION_REPEATS = 10
