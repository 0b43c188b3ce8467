-- uses: ranked_outcomes
SELECT * FROM ranked_outcomes
