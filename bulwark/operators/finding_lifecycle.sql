-- Per endpoint finding: first and last report, last status and days open.
WITH f AS (SELECT DISTINCT * FROM cs_findings),
g AS (
    SELECT tenancy, id, min(upload_timestamp) AS first_upload, max(upload_timestamp) AS last_upload,
           count(DISTINCT upload_timestamp) AS uploads
    FROM f GROUP BY 1, 2
),
last_row AS (
    SELECT f.tenancy, f.id, f.aid, f.created_timestamp, max(f.status) AS last_status
    FROM f JOIN g ON f.tenancy = g.tenancy AND f.id = g.id AND f.upload_timestamp = g.last_upload
    GROUP BY ALL
)
SELECT g.tenancy, g.id, l.aid, g.first_upload, g.last_upload, g.uploads, l.last_status,
       l.last_status = 'closed' AS closed,
       date_diff('day', CAST(CAST(try_cast(NULLIF(l.created_timestamp, '') AS TIMESTAMPTZ) AS TIMESTAMP) AS DATE),
                 CAST(g.last_upload AS DATE)) AS days_open
FROM g JOIN last_row l ON l.tenancy = g.tenancy AND l.id = g.id
