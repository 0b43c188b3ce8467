-- uses: usable_rows
SELECT
    *,
    (sum(ball_count) OVER (
        PARTITION BY pitch_category, inside_pitch, high_pitch, low_pitch
    ))::BIGINT AS zone_count,
    ball_count / zone_count AS outcome_rate,
    outcome_rate / (sum(ball_count) OVER (PARTITION BY outcome) / sum(ball_count) OVER ()) AS lift
FROM (
    SELECT
        pitch_category, inside_pitch, high_pitch, low_pitch, result AS outcome,
        count(*) AS ball_count
    FROM usable_rows
    GROUP BY ALL
)
