SELECT unnest(results) AS listed, outcome
FROM (VALUES
    ('Single', ['Single']),
    ('Home Run', ['Home Run']),
    ('Extra-Base Hit', ['Double', 'Triple']),
    ('Out', [
        'Double Play', 'Field Error', 'Field Out', 'Fielder''s Choice', 'Fielder''s Choice Out',
        'Force Out', 'Grounded Into Double Play', 'Sac Fly', 'Sac Fly Double Play', 'Triple Play'
    ])
) AS listing(outcome, results)
