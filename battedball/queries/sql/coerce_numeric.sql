-- uses: stored, blanked
WITH cells AS (
    SELECT ball_id, name, cell, CASE
        WHEN cell SIMILAR TO '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*'
            AND isfinite(try_cast(cell AS DOUBLE))
        THEN try_cast(cell AS DOUBLE)
    END AS value
    FROM blanked UNPIVOT INCLUDE NULLS (cell FOR name IN (
        pitch_velocity, perceived_velocity, spin_rate, vertical_release, horizontal_release,
        extension, arm_angle, px, pz, bat_speed, swing_length
    ))
)
SELECT *
FROM (SELECT ball_id, name, value FROM cells) PIVOT (any_value(value) FOR name IN (
    pitch_velocity, perceived_velocity, spin_rate, vertical_release, horizontal_release,
    extension, arm_angle, px, pz, bat_speed, swing_length
))
JOIN (
    SELECT ball_id, (count(*) FILTER (cell <> '--' AND value IS NULL))::INT AS bad_cells
    FROM cells
    GROUP BY ball_id
) USING (ball_id)
