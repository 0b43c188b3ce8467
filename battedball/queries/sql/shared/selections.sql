-- uses: features
WITH newest AS (
    SELECT workspace_id, artifact_id, CASE WHEN json_valid(json_text) THEN json_text END AS document
    FROM artifact_files
    WHERE starts_with(file_name, 'selected_features_') AND ends_with(file_name, '.json')
    QUALIFY row_number() OVER (
        PARTITION BY workspace_id ORDER BY modified_at DESC, artifact_id DESC
    ) = 1
),
mentions AS (
    SELECT workspace_id, feature, artifact_id, count(*)::INT AS mention_count, false AS is_fallback
    FROM (SELECT *, unnest(document ->> '$.selected_features[*]') AS name FROM newest)
    JOIN features ON name = feature
        OR if(is_numeric, name = 'num__' || feature, starts_with(name, 'cat__' || feature || '_'))
    GROUP BY workspace_id, feature, artifact_id
)
SELECT * FROM mentions
UNION ALL
SELECT workspace_id, unnest((SELECT list(feature) FROM features)), artifact_id, 0, true
FROM (SELECT workspace_id FROM artifact_files EXCEPT SELECT workspace_id FROM mentions)
LEFT JOIN newest USING (workspace_id)
