-- Rows landed per source, tenant and upload, and how many are distinct.
WITH pages AS (SELECT DISTINCT ON (page_id) * FROM landed_pages WHERE json_valid(body)),
arrays AS (
    SELECT source, tenancy, upload_timestamp,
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
    SELECT source, tenancy, upload_timestamp, e.value AS rec
    FROM arrays, json_each(arrays.items) AS e
    WHERE arrays.items IS NOT NULL AND json_type(e.value) = 'OBJECT'
)
SELECT 'okta_users' AS source, tenancy, upload_timestamp, count(*) AS row_count, count(DISTINCT x) AS distinct_rows FROM okta_users x GROUP BY tenancy, upload_timestamp
UNION ALL
SELECT 'okta_devices' AS source, tenancy, upload_timestamp, count(*) AS row_count, count(DISTINCT x) AS distinct_rows FROM okta_devices x GROUP BY tenancy, upload_timestamp
UNION ALL
SELECT 'cs_hosts' AS source, tenancy, upload_timestamp, count(*) AS row_count, count(DISTINCT x) AS distinct_rows FROM cs_hosts x GROUP BY tenancy, upload_timestamp
UNION ALL
SELECT 'cs_findings' AS source, tenancy, upload_timestamp, count(*) AS row_count, count(DISTINCT x) AS distinct_rows FROM cs_findings x GROUP BY tenancy, upload_timestamp
UNION ALL
SELECT 'training_enrollments' AS source, tenancy, upload_timestamp, count(*) AS row_count, count(DISTINCT x) AS distinct_rows FROM training_enrollments x GROUP BY tenancy, upload_timestamp
UNION ALL
SELECT 'phish_recipients' AS source, tenancy, upload_timestamp, count(*) AS row_count, count(DISTINCT x) AS distinct_rows FROM phish_recipients x GROUP BY tenancy, upload_timestamp
UNION ALL
SELECT 'domain_probes' AS source, tenancy, upload_timestamp, count(*) AS row_count, count(DISTINCT x) AS distinct_rows FROM domain_probes x GROUP BY tenancy, upload_timestamp
UNION ALL
SELECT source, tenancy, upload_timestamp, count(*), count(DISTINCT CAST(rec AS VARCHAR))
FROM records GROUP BY source, tenancy, upload_timestamp
