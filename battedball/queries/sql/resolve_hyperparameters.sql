WITH files AS (
    SELECT
        *,
        CASE WHEN json_valid(json_text) AND regexp_matches(json_text, '^\s*\{') THEN json_text END
            AS document,
        row_number() OVER (ORDER BY modified_at, artifact_id) AS recency
    FROM artifact_files
),
infos AS (
    SELECT
        workspace_id,
        document IS NULL AS is_broken,
        CASE WHEN json_type(document, '$.model_name') = 'VARCHAR' THEN document ->> 'model_name' END
            AS preferred
    FROM files
    WHERE file_name = 'model_info.json'
    QUALIFY recency = max(recency) OVER (PARTITION BY workspace_id)
),
taken AS (
    SELECT
        workspace_id,
        artifact_id,
        document,
        coalesce(starts_with(file_name, 'hyperparams/' || preferred || '_'), false) AS is_preferred,
        coalesce(lower(document ->> 'model_name'), 'boosted_depthwise') AS name
    FROM files LEFT JOIN infos USING (workspace_id)
    WHERE starts_with(file_name, 'hyperparams/') AND ends_with(file_name, '.json')
        AND is_broken IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY workspace_id ORDER BY is_preferred DESC, recency DESC
    ) = 1
),
readable AS (
    SELECT
        *,
        name IN ('random_forest', 'boosted_depthwise', 'boosted_leaf_limited', 'boosted_bootstrap')
            AS is_known,
        CASE WHEN is_known THEN json_extract(document, '$.params') END AS p
    FROM taken
    WHERE document IS NOT NULL
)
SELECT
    workspace_id,
    if(is_preferred, 'best', 'newest') AS origin,
    artifact_id,
    if(is_known, name, 'boosted_depthwise') AS model_name,
    CASE
        WHEN json_type(p, '$.n_estimators') LIKE '%BIGINT' THEN p ->> 'n_estimators'
        WHEN json_type(p, '$.iterations') LIKE '%BIGINT' THEN p ->> 'iterations'
    END::BIGINT AS trees,
    CASE
        WHEN json_type(p, '$.max_depth') LIKE '%BIGINT' THEN p ->> 'max_depth'
        WHEN json_type(p, '$.depth') LIKE '%BIGINT' THEN p ->> 'depth'
    END::BIGINT AS max_depth,
    CASE WHEN json_type(p, '$.learning_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN p ->> 'learning_rate' END::DOUBLE AS learning_rate
FROM readable
UNION ALL
SELECT DISTINCT workspace_id, 'default', NULL, 'boosted_depthwise', 200, 10, 0.1
FROM files ANTI JOIN readable USING (workspace_id)
