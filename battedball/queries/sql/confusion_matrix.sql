-- uses: class_scores, code_names
WITH classes AS (SELECT * FROM code_names SEMI JOIN class_scores USING (run_id, code))
SELECT
    t.run_id,
    t.code AS true_code,
    p.code AS predicted_code,
    t.name AS true_name,
    p.name AS predicted_name,
    count(prediction_id) AS cell_count
FROM classes AS t
JOIN classes AS p ON p.run_id = t.run_id
LEFT JOIN judged ON judged.run_id = t.run_id AND true_code = t.code AND predicted_code = p.code
GROUP BY ALL
