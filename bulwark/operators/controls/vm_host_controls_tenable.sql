-- VM01-VM08 on network-scanner assets: no open finding of the class.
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
vulns_all AS (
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

),
assets AS (
    SELECT * FROM assets_all
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
),
vulns AS (
    SELECT * FROM vulns_all
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
),
classes(metric_id, want_e, want_p, want_os) AS (
    VALUES ('VM01', true, true, true), ('VM02', true, true, false),
           ('VM03', true, false, true), ('VM04', true, false, false),
           ('VM05', false, true, true), ('VM06', false, true, false),
           ('VM07', false, false, true), ('VM08', false, false, false)
),
counts AS (
    SELECT v.tenancy, CAST(v.upload_timestamp AS DATE) AS day, v.asset_uuid, c.metric_id,
           count(*) AS n
    FROM vulns v JOIN classes c ON v.has_exploit = c.want_e AND v.has_patch = c.want_p
     AND contains(v.plugin_cpe, CASE WHEN c.want_os THEN 'cpe:/o:' ELSE 'cpe:/a:' END)
    WHERE v.state IN ('OPEN', 'REOPENED')
    GROUP BY ALL
)
SELECT a.tenancy, c.metric_id, a.hostnames AS resource, a.upload_timestamp,
       CAST(CASE WHEN COALESCE(n.n, 0) = 0 THEN 1 ELSE 0 END AS DOUBLE) AS compliance,
       CASE WHEN COALESCE(n.n, 0) = 0 THEN 'No open findings in this class'
            ELSE CAST(n.n AS VARCHAR) || ' open findings in this class' END AS detail
FROM assets a CROSS JOIN classes c
LEFT JOIN counts n ON n.tenancy = a.tenancy AND n.day = CAST(a.upload_timestamp AS DATE)
 AND n.asset_uuid = a.id AND n.metric_id = c.metric_id
WHERE date_diff('day', CAST(a.last_seen AS DATE), CAST(a.upload_timestamp AS DATE)) < 7
