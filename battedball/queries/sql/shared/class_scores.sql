-- uses: judged
SELECT
    run_id,
    code,
    count(*) FILTER (true_code = code) AS support,
    count(*) FILTER (true_code = predicted_code) AS correct,
    coalesce(correct / nullif(count(*) FILTER (predicted_code = code), 0), 0) AS p,
    coalesce(correct / nullif(support, 0), 0) AS r,
    coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
FROM (SELECT *, unnest(list_distinct([true_code, predicted_code])) AS code FROM judged)
GROUP BY run_id, code
