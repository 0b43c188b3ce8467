SELECT unnest(types) AS listed, category
FROM (VALUES
    ('Fastball', [
        '2-Seam Fastball', '4-Seam Fastball', 'Cutter', 'Fastball', 'Sinker', 'Split-Finger'
    ]),
    ('Breaking', ['Curveball', 'Knuckle Curve', 'Slider', 'Slurve', 'Sweeper']),
    ('Offspeed', ['Changeup', 'Eephus', 'Forkball'])
) AS listing(category, types)
