WITH documents AS (
    SELECT resource_id, kind, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM catalog_responses
),
listed AS (
    SELECT DISTINCT unnest(document ->> '$.data.collectionMetadata.childDatasets[*]') AS dataset_id
    FROM documents
    WHERE kind = 'collection'
)
SELECT dataset_id, document ->> '$.data.name' AS name, coalesce(contains(name, 'onwards'), false) AS is_live
FROM listed LEFT JOIN documents ON resource_id = dataset_id AND kind = 'dataset'
WHERE dataset_id IS NOT NULL
