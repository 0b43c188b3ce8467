-- uses: outcomes, stored, blanked, tracked
SELECT DISTINCT result, coalesce(outcome, result) AS outcome, listed IS NOT NULL AS is_listed
FROM tracked LEFT JOIN outcomes ON listed = result
