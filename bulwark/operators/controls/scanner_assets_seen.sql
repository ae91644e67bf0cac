-- OP01 on network-scanner assets: seen within 30 days.
WITH assets_all AS (
WITH pages AS (
    SELECT DISTINCT ON (page_id) * FROM landed_pages
    WHERE source = 'tenable_assets' AND json_valid(body)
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
    SELECT DISTINCT tenancy, upload_timestamp, e.value AS rec
    FROM arrays, json_each(arrays.items) AS e
    WHERE arrays.items IS NOT NULL AND json_type(e.value) = 'OBJECT'
)
SELECT tenancy, upload_timestamp, rec->>'$.id' AS id,
       COALESCE(json_type(rec, '$.has_agent') = 'BOOLEAN' AND rec->>'$.has_agent' = 'true', false) AS has_agent,
       rec->>'$.hostnames[0]' AS hostnames, rec->>'$.fqdns[0]' AS fqdns, rec->>'$.ipv4s[0]' AS ipv4s,
       rec->>'$.operating_systems[0]' AS operating_systems,
       CAST(date_trunc('second', try_cast(NULLIF(rec->>'$.first_seen', '') AS TIMESTAMPTZ)) AS TIMESTAMP) AS first_seen, CAST(date_trunc('second', try_cast(NULLIF(rec->>'$.last_seen', '') AS TIMESTAMPTZ)) AS TIMESTAMP) AS last_seen,
       rec->>'$.sources[0].name' AS source_name,
       CAST(date_trunc('second', try_cast(NULLIF(rec->>'$.sources[0].first_seen', '') AS TIMESTAMPTZ)) AS TIMESTAMP) AS source_first_seen,
       CAST(date_trunc('second', try_cast(NULLIF(rec->>'$.sources[0].last_seen', '') AS TIMESTAMPTZ)) AS TIMESTAMP) AS source_last_seen,
       COALESCE(try_cast(rec->>'$.acr_score' AS DOUBLE), 0) AS acr_score,
       COALESCE(try_cast(rec->>'$.exposure_score' AS DOUBLE), 0) AS exposure_score
FROM records

),
assets AS (
    SELECT * FROM assets_all
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
)
SELECT tenancy, 'OP01' AS metric_id, hostnames AS resource, upload_timestamp,
       CAST(CASE WHEN date_diff('day', CAST(last_seen AS DATE), CAST(upload_timestamp AS DATE)) < 31 THEN 1 ELSE 0 END AS DOUBLE) AS compliance,
       CASE WHEN date_diff('day', CAST(last_seen AS DATE), CAST(upload_timestamp AS DATE)) < 31 THEN 'Last seen ' || strftime(last_seen, '%Y-%m-%d')
            ELSE 'Not seen since ' || strftime(last_seen, '%Y-%m-%d') END AS detail
FROM assets
WHERE hostnames IS NOT NULL
