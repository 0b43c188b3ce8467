-- uses: features
SELECT
    *,
    CASE WHEN builtin_total IS NOT NULL THEN row_number() OVER (
        PARTITION BY run_id ORDER BY builtin_total DESC NULLS LAST, source_feature
    ) END::INT AS builtin_rank,
    CASE WHEN permutation_total IS NOT NULL THEN row_number() OVER (
        PARTITION BY run_id ORDER BY permutation_total DESC NULLS LAST, source_feature
    ) END::INT AS permutation_rank,
    coalesce(builtin_rank <= 10 AND permutation_rank <= 10, false) AS top_in_both
FROM (
    SELECT
        run_id,
        f.feature AS source_feature,
        round(sum(importance) FILTER (kind = 'builtin'), 9) AS builtin_total,
        round(sum(importance) FILTER (kind = 'permutation'), 9) AS permutation_total
    FROM importance_reports AS r
    JOIN features AS f ON if(
        is_numeric,
        r.feature = 'num__' || f.feature,
        starts_with(r.feature, 'cat__' || f.feature || '_')
    )
    WHERE isfinite(importance) AND kind IN ('builtin', 'permutation')
    GROUP BY run_id, source_feature
)
