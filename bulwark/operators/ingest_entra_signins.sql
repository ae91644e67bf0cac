-- Sign-ins of the last 180 days before each upload.
WITH pages AS (
    SELECT DISTINCT ON (page_id) * FROM landed_pages
    WHERE source = 'entra_signins' AND json_valid(body)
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
SELECT * FROM (
    SELECT tenancy, upload_timestamp, rec->>'$.userPrincipalName' AS user_principal_name,
           CAST(date_trunc('second', try_cast(NULLIF(rec->>'$.createdDateTime', '') AS TIMESTAMPTZ)) AS TIMESTAMP) AS created_date_time
    FROM records
)
WHERE created_date_time IS NOT NULL AND created_date_time >= upload_timestamp - INTERVAL 180 DAY
