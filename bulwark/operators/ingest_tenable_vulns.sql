-- Scanner findings with defaulted exploit and patch flags.
WITH pages AS (
    SELECT DISTINCT ON (page_id) * FROM landed_pages
    WHERE source = 'tenable_vulns' AND json_valid(body)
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
SELECT tenancy, upload_timestamp, rec->>'$.asset.uuid' AS asset_uuid,
       rec->>'$.asset.hostname' AS asset_hostname,
       rec->>'$.asset.operating_system[0]' AS asset_operating_system,
       rec->>'$.state' AS state, rec->>'$.severity' AS severity,
       try_cast(rec->>'$.plugin.id' AS BIGINT) AS plugin_id, rec->>'$.plugin.name' AS plugin_name,
       rec->>'$.plugin.family' AS plugin_family,
       CAST(date_trunc('second', try_cast(NULLIF(rec->>'$.plugin.published_date', '') AS TIMESTAMPTZ)) AS TIMESTAMP) AS plugin_published_date,
       CASE WHEN json_type(rec, '$.plugin.cpe') = 'ARRAY'
            THEN CAST(json_extract(rec, '$.plugin.cpe') AS VARCHAR) ELSE '[]' END AS plugin_cpe,
       COALESCE(try_cast(rec->>'$.plugin.has_patch' AS BOOLEAN), false) AS has_patch,
       COALESCE(try_cast(rec->>'$.plugin.exploit_available' AS BOOLEAN), false) AS has_exploit,
       try_cast(rec->>'$.plugin.cvss3.base_score' AS DOUBLE) AS cvss_v3_base_score,
       CAST(date_trunc('second', try_cast(NULLIF(rec->>'$.first_found', '') AS TIMESTAMPTZ)) AS TIMESTAMP) AS first_found, CAST(date_trunc('second', try_cast(NULLIF(rec->>'$.last_found', '') AS TIMESTAMPTZ)) AS TIMESTAMP) AS last_found,
       rec->>'$.output' AS output
FROM records
