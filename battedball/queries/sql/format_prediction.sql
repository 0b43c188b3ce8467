-- uses: ranked_outcomes
SELECT prediction_id, outcome, replace(lower(outcome), ' ', '-') AS outcome_slug, percent_text
FROM ranked_outcomes
WHERE outcome_rank = 1
