-- Directory audit events, one per tenancy, upload and event id.
WITH pages AS (
    SELECT DISTINCT ON (page_id) * FROM landed_pages
    WHERE source = 'entra_audit_logs' AND json_valid(body)
),
arrays AS (
    SELECT tenancy, upload_timestamp,
           CASE WHEN json_type(body) = 'ARRAY' THEN body::JSON
                WHEN json_type(body, '$.value') = 'ARRAY' THEN json_extract(body, '$.value')
                WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data')
                WHEN json_type(body, '$.resources') = 'ARRAY' THEN json_extract(body, '$.resources')
                WHEN json_type(body, '$.devices') = 'ARRAY' THEN json_extract(body, '$.devices')
                WHEN json_type(body, '$.records') = 'ARRAY' THEN json_extract(body, '$.records')
           END AS items
    FROM pages
),
records AS (
    SELECT  tenancy, upload_timestamp, e.value AS rec
    FROM arrays, json_each(arrays.items) AS e
    WHERE arrays.items IS NOT NULL AND json_type(e.value) = 'OBJECT'
)
SELECT DISTINCT tenancy, upload_timestamp, rec->>'$.id' AS id,
       rec->>'$.activityDisplayName' AS activity_display_name,
       CAST(date_trunc('second', try_cast(NULLIF(rec->>'$.activityDateTime', '') AS TIMESTAMPTZ)) AS TIMESTAMP) AS activity_date_time,
       rec->>'$.targetResources[0].userPrincipalName' AS user_principal_name,
       CASE WHEN json_type(rec, '$.initiatedBy.user') = 'OBJECT'
            THEN rec->>'$.initiatedBy.user.userPrincipalName'
            ELSE rec->>'$.initiatedBy.app.displayName' END AS initiated_by
FROM records
WHERE rec->>'$.id' IS NOT NULL
