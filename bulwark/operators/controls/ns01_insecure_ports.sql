-- NS01: no plain HTTP unless it redirects to HTTPS.
WITH probes AS (
    SELECT * FROM (SELECT DISTINCT * FROM domain_probes)
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
),
t AS (
    SELECT tenancy, domain, upload_timestamp,
           COALESCE(http_status = 200, false) AS p80,
           COALESCE(first_hop_status = 301 AND starts_with(first_hop_location, 'https://'), false) AS red
    FROM probes WHERE domain IS NOT NULL
)
SELECT tenancy, 'NS01' AS metric_id, domain AS resource, upload_timestamp,
       CAST(CASE WHEN NOT p80 OR (p80 AND red) THEN 1 ELSE 0 END AS DOUBLE) AS compliance,
       CASE WHEN NOT p80 THEN 'Port 80 closed'
            WHEN red THEN 'Port 80 redirecting to HTTPS'
            ELSE 'Port 80 open and not redirecting to HTTPS' END AS detail
FROM t
